"""b-bit MinHash signatures, and a multi-index join that finds all pairs within a Hamming radius.

Two signatures differ at a position with probability one minus their sets' Jaccard similarity.
Signatures are split into `chunks`. If two differ in at most `radius` positions, then by the
pigeonhole principle some chunk contains at most `chunk_errors` differences (Norouzi, Punjani and
Fleet 2012). Masking every combination of that many symbols in every chunk therefore guarantees
that the two share a join key.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.llm.linking import PairPredicate
from probeloom.llm.words import counts_to_offsets, list_array, hash_uint64
from probeloom.operators.groups import join_lookup
from probeloom.sources.scratch import materialize


@dataclass(frozen=True)
class SignatureScheme:
    """Signature layout: `chunks` integers, each packing `chunk_symbols` symbols of `bits` bits.

    The defaults give 120 symbols and a radius of 47. Fewer than one in a million pairs with
    similarity 0.8 fall outside it, and the 48-bit keys rarely collide by chance.
    """

    bits: int = 12
    chunk_symbols: int = 5
    chunks: int = 24
    chunk_errors: int = 1

    def __post_init__(self):
        if not (1 <= self.bits <= 16 and self.bits * self.chunk_symbols <= 63):
            raise ValueError("a symbol has 1 to 16 bits, and a chunk at most 63")
        if not (self.chunks >= 1 and 0 <= self.chunk_errors < self.chunk_symbols):
            raise ValueError("there must be a chunk, with fewer errors than symbols")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that sets of this similarity have signatures beyond the radius."""
        n = self.length
        return sum(
            math.comb(n, k) * (1 - similarity) ** k * similarity ** (n - k)
            for k in range(self.radius + 1, n + 1)
        )

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Compute a signature for each set of 64-bit hashes. Empty sets get empty signatures."""
        non_empty = np.diff(offsets) > 0
        values = (hashes >> 32).astype(np.uint32)
        starts = offsets[:-1][non_empty]
        multipliers = (
            hash_uint64(np.arange(1, self.length + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.column_stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers]
        )
        symbols = (
            hash_uint64(min_hashes.astype(np.uint64)) >> (64 - self.bits)
        ).astype(np.int64)
        packed = (symbols.reshape(-1, self.chunk_symbols) << self._shifts()).sum(axis=1)
        return list_array(counts_to_offsets(non_empty) * self.chunks, packed)

    def masks(self) -> list[int]:
        """Return bitmasks that clear each combination of `chunk_errors` symbols in a chunk."""
        symbol_mask = (1 << self.bits) - 1
        shift_combinations = combinations(self._shifts().tolist(), self.chunk_errors)
        return [
            ~sum(symbol_mask << shift for shift in shifts)
            for shifts in shift_combinations
        ]

    def within_radius(self, signatures: pa.Array, _tiles: np.ndarray) -> PairPredicate:
        packed = signatures.flatten().to_numpy()[:, None]
        symbols = (packed >> self._shifts()) & ((1 << self.bits) - 1)
        symbols = symbols.astype(np.uint16).reshape(-1, self.length)
        return (
            lambda a, b: np.count_nonzero(symbols[a] != symbols[b], axis=1)
            <= self.radius
        )

    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols) * self.bits


def find_shared_buckets(signatures: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Group (id, signature) rows that share a bucket key, returning (group, id, n_bytes).

    Near-duplicates collide on dozens of keys, so all buckets with the same minimum id are merged
    into one group identified by that id. For a bucket of two, the min and max aggregates already
    give both members, so only larger buckets need a lookup join.
    """
    masks = F.lit(scheme.masks()).cast("array<long>")
    key = F.xxhash64("pos", "mask", F.col("col").bitwiseAND(F.col("mask")))
    keys = (
        signatures.select("id", F.posexplode("signature"))
        .withColumn("mask", F.explode(masks))
        .select(key.alias("key"), "id")
    )
    bucket_stats = keys.groupBy("key").agg(
        F.count("*").alias("count"),
        F.min("id").alias("group"),
        F.max("id").alias("last"),
    )
    shared_buckets = materialize(bucket_stats.filter("count > 1"))
    pairs = shared_buckets.filter("count = 2").select(
        "group", F.explode(F.array("group", "last"))
    )
    large_buckets = shared_buckets.filter("count > 2").drop("last")
    members = (
        join_lookup(keys, large_buckets, ["key"], count="count")
        .select("group", "id")
        .union(pairs)
    )
    return materialize(
        members.distinct().withColumn("n_bytes", F.lit(8 * scheme.chunks))
    )
