"""Vectorised word splitting and shingling, using flat NumPy arrays over Arrow buffers."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 30x the text size; at this chunk size they fit in the CPU caches.
CHUNK_BYTES = 512 * 1024
_ROW_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about `n_bytes` each, without splitting any text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // n_bytes, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def text_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with `chunk_slices`, releasing unused memory to the OS after each chunk."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], n_bytes):
            yield batch[rows]
            pa.default_memory_pool().release_unused()


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` values that begin at `starts[i]` and advance by `step`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. The `np.unique` hash table is much slower on mostly distinct values."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets (the inverse of `utf8_bytes`)."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text `i` spans word indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace."""
        data, offsets = _utf8_bytes_with_separators(pc.ascii_lower(texts))
        return cls._from_mask(
            data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Extract case-folded runs of Unicode letters, marks and digits."""
        data, offsets = _utf8_bytes_with_separators(
            pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        )
        word_mask = ((data >= 0x61) & (data <= 0x7A)) | (
            (data >= 0x30) & (data <= 0x39)
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        categories = {
            cp: unicodedata.category(chr(cp))[0]
            for cp in sorted_distinct(codepoints).tolist()
        }
        is_word_char = np.isin(
            codepoints, [cp for cp, category in categories.items() if category in "LMN"]
        )
        word_mask[non_ascii] = np.repeat(
            is_word_char, 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
        )
        return cls._from_mask(data, offsets, word_mask)

    @classmethod
    def _from_mask(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, word_mask, starts, ends, np.searchsorted(starts, offsets))

    def strings(self) -> pa.Array:
        return string_array(
            self.data[self.inside], counts_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_blocks = (self.ends - self.starts + 7) >> 3
        block_starts = concat_ranges(self.starts, n_blocks, step=8)
        bytes_left = (np.repeat(self.ends, n_blocks) - block_starts).view(np.uint64)
        blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(bytes_left, 8))
        prefix_sums = np.cumsum(hash_uint64(blocks + bytes_left * _GOLDEN))[
            bytes_left <= 8
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def shingle_bounds(self, width: int) -> np.ndarray:
        """Return per-text shingle offsets, analogous to `bounds`.

        A text with fewer than `width` words has one shingle, and a text with no words has none.
        """
        n_words = np.diff(self.bounds)
        return counts_to_offsets(
            np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        )

    def shingle_columns(self, values: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield one array of word values per position in the shingle, using 0 for padding."""
        padded = np.insert(values, np.repeat(self.bounds[1:], width - 1), 0)
        text_starts = self.bounds[:-1] + (width - 1) * np.arange(len(self.bounds) - 1)
        shingle_starts = concat_ranges(text_starts, np.diff(self.shingle_bounds(width)))
        return (padded[shift:][shingle_starts] for shift in range(width))

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each shingle, including duplicates, and the `shingle_bounds`."""
        columns = self.shingle_columns(self.hashes(), width)
        combined = next(columns)
        for column in columns:
            combined = combined * _GOLDEN + column
        return hash_uint64(combined), self.shingle_bounds(width)


def _utf8_bytes_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `utf8_bytes`, but append a space to each text so that words never span two texts."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return utf8_bytes(pc.binary_join_element_wise(texts.fill_null(""), empty, space))
