"""SimHash fingerprints of benchmark items, and similarity search over sliding shingle windows."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from probeloom.llm.words import (
    counts_to_offsets,
    concat_ranges,
    offsets_to_parent_indices,
    sorted_distinct,
)

# Weight of a shingle that occurs in at most one item. Integer weights keep all sums exact.
FULL_WEIGHT = 16

_BITS = 64
_SEGMENT_SIZE = 8192


def cumulative_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute prefix sums of each bit's weighted votes, so any window needs only one comparison."""
    signs = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).view(np.int8) * 2 - 1
    )
    votes = np.zeros((len(hashes) + 1, _BITS), np.int32)
    np.cumsum(
        signs * weights.astype(np.int8)[:, None], axis=0, dtype=np.int32, out=votes[1:]
    )
    return votes


def window_fingerprints(
    votes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.packbits(votes[ends] > votes[starts], axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Multi-index hash table for finding all fingerprints within `radius` bits of a query.

    A matching pair differs by at most `radius // n_blocks` bits in at least one block. These bit
    flips are enumerated half at index time and half at query time, keeping both key lists short.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, n_blocks: int):
        self.fingerprints = fingerprints
        self.radius = radius
        block_offsets = np.arange(n_blocks + 1) * _BITS // n_blocks
        max_flips = radius // n_blocks
        self.probes = _enumerate_bit_flips(block_offsets, max_flips // 2)
        keys = _bucket_keys(
            fingerprints,
            _enumerate_bit_flips(block_offsets, max_flips - max_flips // 2),
        )
        order = np.argsort(keys, axis=None)
        self.holders = (order // keys.shape[1]).astype(np.int32)
        self.keys, self.counts = np.unique(keys, return_counts=True)
        self.firsts = counts_to_offsets(self.counts)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (query index, fingerprint index) pairs within the radius."""
        probe_keys = _bucket_keys(queries, self.probes)
        buckets = np.minimum(np.searchsorted(self.keys, probe_keys), len(self.keys) - 1)
        is_hit = self.keys[buckets] == probe_keys
        counts = self.counts[buckets[is_hit]]
        query_indices = np.repeat(np.nonzero(is_hit)[0], counts)
        candidates = self.holders[concat_ranges(self.firsts[buckets[is_hit]], counts)]
        in_radius = (
            np.bitwise_count(queries[query_indices] ^ self.fingerprints[candidates])
            <= self.radius
        )
        return np.divmod(
            sorted_distinct(query_indices[in_radius] << 32 | candidates[in_radius]),
            1 << 32,
        )


def _enumerate_bit_flips(block_offsets: np.ndarray, max_flips: int) -> np.ndarray:
    """Return (shift, mask, XOR mask) for each block and each combination of up to `max_flips` bits.

    The XOR mask also stores the block index in the high bits.
    """
    return np.array(
        [
            (shift, (1 << width) - 1, block << 32 | sum(1 << bit for bit in bits))
            for block, (shift, width) in enumerate(
                zip(block_offsets.tolist(), np.diff(block_offsets).tolist())
            )
            for n_bits in range(max_flips + 1)
            for bits in combinations(range(width), n_bits)
        ],
        np.uint64,
    )


def _bucket_keys(fingerprints: np.ndarray, flips: np.ndarray) -> np.ndarray:
    shifts, masks, xor_masks = flips.T
    return (fingerprints[:, None] >> shifts) & masks ^ xor_masks


class ItemIndex:
    """Index of items as multisets of weighted shingles, with one `HammingIndex` per item length."""

    def __init__(
        self,
        hashes: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        radius: int,
        n_blocks: int,
    ):
        self.vocabulary, first_indices, self.terms = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        # Out-of-vocabulary shingles map to term -1, which selects the last weight.
        self.weights = np.append(weights[first_indices], FULL_WEIGHT).astype(np.int64)
        self.bounds = offsets
        self.totals = np.diff(counts_to_offsets(weights)[offsets])
        self.sieve_shift = _BITS - 5 - len(self.vocabulary).bit_length()
        self.sieve = np.zeros(1 << (_BITS - self.sieve_shift), bool)
        self.sieve[self.vocabulary >> self.sieve_shift] = True
        self.by_length = {}
        for length in sorted_distinct(np.diff(offsets)).tolist():
            items = np.flatnonzero(np.diff(offsets) == length)
            positions = concat_ranges(offsets[items], np.full(len(items), length))
            starts = np.arange(len(items)) * length
            votes = cumulative_votes(hashes[positions], weights[positions])
            fingerprints = window_fingerprints(votes, starts, starts + length)
            self.by_length[length] = items, HammingIndex(fingerprints, radius, n_blocks)

    def matches(
        self, hashes: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (start shingle, item, similarity) for verified windows in the texts."""
        terms = self._terms_of(hashes)
        max_length = max(self.by_length)
        hits = np.flatnonzero(terms >= 0)
        if not len(hits):
            return
        # A window with no in-vocabulary shingle has similarity 0, so only search spans around hits.
        text_indices = np.searchsorted(offsets, hits, "right") - 1
        span_starts = np.maximum(hits - max_length + 1, offsets[text_indices])
        span_ends = np.minimum(hits + max_length, offsets[text_indices + 1])
        is_new_span = np.append(True, span_starts[1:] >= span_ends[:-1])
        span_starts = span_starts[is_new_span]
        span_ends = span_ends[np.roll(is_new_span, -1)]
        positions = concat_ranges(span_starts, span_ends - span_starts)
        max_ends = np.repeat(
            np.cumsum(span_ends - span_starts), span_ends - span_starts
        )
        for segment_start in range(0, len(positions), _SEGMENT_SIZE):
            segment = positions[
                segment_start : segment_start + _SEGMENT_SIZE + max_length
            ]
            ends = (
                max_ends[segment_start : segment_start + _SEGMENT_SIZE] - segment_start
            )
            for starts, *match in self._search(
                hashes[segment], terms[segment], ends, threshold
            ):
                yield segment[starts], *match

    def _terms_of(self, hashes: np.ndarray) -> np.ndarray:
        terms = np.full(len(hashes), -1)
        candidates = np.flatnonzero(
            self.sieve[(hashes >> self.sieve_shift).view(np.int64)]
        )
        positions = np.searchsorted(self.vocabulary, hashes[candidates]) % len(
            self.vocabulary
        )
        terms[candidates] = np.where(
            self.vocabulary[positions] == hashes[candidates], positions, -1
        )
        return terms

    def _search(
        self,
        hashes: np.ndarray,
        terms: np.ndarray,
        max_ends: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        weights = self.weights[terms]
        votes = cumulative_votes(hashes, weights)
        cum_weight = counts_to_offsets(weights)
        cum_vocab_weight = counts_to_offsets(weights * (terms >= 0))
        all_starts = np.arange(len(max_ends))
        for length, (items, index) in self.by_length.items():
            ends = np.minimum(all_starts + length, max_ends)
            window_weight = cum_weight[ends] - cum_weight[all_starts]
            overlap = cum_vocab_weight[ends] - cum_vocab_weight[all_starts]
            # Similarity upper bound: assume all in-vocabulary shingles come from the lowest-weight
            # item of this length.
            starts = np.flatnonzero(
                overlap / (window_weight + self.totals[items].min() - overlap)
                >= threshold
            )
            if not len(starts):
                continue
            windows, candidates = index.search(
                window_fingerprints(votes, starts, ends[starts])
            )
            if not len(windows):
                continue
            starts = starts[windows]
            candidates = items[candidates]
            overlap = self._common_weight(terms, starts, ends[starts], candidates)
            similarity = overlap / (
                window_weight[starts] + self.totals[candidates] - overlap
            )
            verified = similarity >= threshold
            yield starts[verified], candidates[verified], similarity[verified]

    def _common_weight(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return the weight of the multiset intersection for each (window, item) pair."""
        window_keys, window_counts = _count_terms_by_range(terms, starts, ends)
        item_keys, item_counts = _count_terms_by_range(
            self.terms, self.bounds[items], self.bounds[items + 1]
        )
        shared_keys, window_indices, item_indices = np.intersect1d(
            window_keys, item_keys, assume_unique=True, return_indices=True
        )
        pair_indices, shifted_terms = np.divmod(shared_keys, 1 << 32)
        counts = np.minimum(window_counts[window_indices], item_counts[item_indices])
        return np.bincount(
            pair_indices, counts * self.weights[shifted_terms - 1], len(items)
        )


def _count_terms_by_range(
    terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed (range index, term + 1) keys and their counts."""
    range_indices = offsets_to_parent_indices(counts_to_offsets(ends - starts))
    return np.unique_counts(
        range_indices << 32 | (terms[concat_ranges(starts, ends - starts)] + 1)
    )
