"""Batch tokenization using a tokenizer file from the `tokenizers` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from probeloom.llm.words import (
    counts_to_offsets,
    chunk_slices,
    concat_ranges,
    string_array,
    utf8_bytes,
)

# Cache limit: about 20 MB of pieces and their ids. On overflow, only the older half is retained.
_MAX_REMEMBERED_PIECES = 400_000
_PIECES_PER_CALL = 256


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Caching encoder with the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never merges across the start of a word, so texts are split there and
    only uncached pieces are tokenized. Texts are encoded without splitting if they contain an
    added token or the tokenizer is of another type.
    """

    def __init__(self, definition: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.may_cut = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )
        self.added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.token_bytes = _token_byte_lengths(tokenizer) if self.may_cut else None
        self.pieces = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Texts must not be null."""
        if not self.may_cut:
            return self._encode_whole(texts)
        data, offsets = utf8_bytes(texts)
        split_mask = _safe_split_mask(data, offsets)
        for token in self.added:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                split_mask[offsets[row] + 1 : offsets[row + 1]] = False
        piece_offsets = np.flatnonzero(split_mask)
        cache_indices = self._remember(string_array(data, piece_offsets))
        starts = self.bounds[cache_indices]
        counts = self.bounds[cache_indices + 1] - starts
        ids = self.ids[concat_ranges(starts, counts)]
        return ids, counts_to_offsets(counts)[np.searchsorted(piece_offsets, offsets)]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = chain.from_iterable(
            self.tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            for rows in chunk_slices(texts)
        )
        ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return np.concatenate(ids), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        if len(self.pieces) > _MAX_REMEMBERED_PIECES:
            half = _MAX_REMEMBERED_PIECES // 2
            self.pieces, self.bounds = self.pieces[:half], self.bounds[: half + 1]
            self.ids = self.ids[: self.bounds[-1]]
        # Build hash tables from the current batch only; building one for the whole cache is slow.
        encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self.pieces, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_pieces = encoded.dictionary.take(misses)
            ids, offsets = self._encode_pieces(new_pieces)
            cache_indices[misses] = len(self.pieces) + np.arange(len(new_pieces))
            self.pieces = pa.concat_arrays([self.pieces, new_pieces])
            self.bounds = np.concatenate([self.bounds, len(self.ids) + offsets[1:]])
            self.ids = np.concatenate([self.ids, ids])
        return cache_indices[encoded.indices.to_numpy()]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_whole`, but pack pieces together and recover offsets from byte lengths."""
        if self.token_bytes is None:
            return self._encode_whole(pieces)
        words = pieces.to_numpy(False).tolist()
        id_batches = []
        for start in range(0, len(words), _PIECES_PER_CALL):
            batch = words[start : start + _PIECES_PER_CALL]
            (encoding,) = self.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        return ids, np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]), utf8_bytes(pieces)[1]
        )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each byte-level token by id, or None if encoding may be lossy."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added = tokenizer.get_added_tokens_decoder().values()
    if (
        not isinstance(model, models.BPE)
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
        or any(
            model.token_to_id(byte) is None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        or any(
            token.lstrip or token.rstrip or not token.content.isascii()
            for token in added
        )
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _safe_split_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where byte-level pre-tokenization always splits.

    These fall at a space that precedes a letter, and at an ASCII non-letter that follows an ASCII
    letter. A multibyte character counts as a letter only if its lead byte cannot start whitespace.
    """
    lowercased = data | 0x20
    is_letter = (lowercased >= 0x61) & (lowercased <= 0x7A)
    is_multibyte_letter = ((data >= 0xC3) & (data <= 0xE0)) | (data >= 0xE4)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = (data[:-1] == 0x20) & (is_letter | is_multibyte_letter)[1:]
    split_mask[offsets[offsets > 0] - 1] = False
    split_mask[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    split_mask[offsets] = True
    return split_mask
