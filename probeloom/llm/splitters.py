"""Range partitioning by size, with boundaries (splitters) chosen from size-weighted key samples.

Spark's built-in range partitioner balances row counts and resamples on every run. Here partitions
are balanced by bytes and depend only on the data, so a rerun writes the same files.

A key is a pair of 64-bit integers. Rows with the same `major` are co-located unless they exceed a
range's size limit on their own, in which case they are split by `minor`.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.llm.words import counts_to_offsets
from probeloom.sources.scratch import materialize

_MIN_PART_BYTES = 1024 * 1024

# A range targets 1% of a shard and may hold twice that, so shard sizes differ by about 2%.
_RANGES_PER_SHARD = 100
_RANGES_PER_PART = 8

# Together these bound the sample collected to the driver, regardless of table size.
_MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 24

_SIGN_BIT = 1 << 63


@dataclass(frozen=True)
class Partitioning:
    """Mapping from consecutive key ranges to parts. A shard is a run of consecutive parts.

    A range holding a single hot key may be salted into several pieces; all others are one piece.
    """

    splitters: list[int]
    piece_bounds: np.ndarray
    part_of_piece: np.ndarray
    n_shards: int
    parts_per_shard: int

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add `part` based on `major` and `minor`, and repartition to one partition per part."""
        splitters = _as_bytes(self.splitters)
        offsets = self.piece_bounds
        part_ids = self.part_of_piece

        @F.arrow_udf("int")
        def assign_part(major: pa.Array, minor: pa.Array, salt: pa.Array) -> pa.Array:
            range_ids = _range_numbers(splitters, major, minor)
            return pa.array(
                part_ids[
                    offsets[range_ids] + salt.to_numpy() % np.diff(offsets)[range_ids]
                ]
            )

        row_salt = F.xxhash64(F.monotonically_increasing_id())
        assigned_df = df.withColumn("part", assign_part("major", "minor", row_salt))
        return assigned_df.repartitionById(self.n_shards * self.parts_per_shard, "part")


def plan_partitioning(
    df: DataFrame, n_shards: int, part_bytes: int | None = None
) -> Partitioning:
    """Plan size-balanced shards for rows with `major`, `minor` and a positive `size`.

    `part_bytes` defaults to the input partition size, spark.sql.files.maxPartitionBytes.
    """
    spark = df.sparkSession
    part_bytes = part_bytes or spark._jconf.filesMaxPartitionBytes()
    if n_shards < 1 or part_bytes < 1:
        raise ValueError("the number of shards and the size of a part must be positive")
    key_stats = materialize(
        df.groupBy("major", "minor").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    total_size = key_stats.agg(F.sum("size")).first()[0] or 1
    parallelism = spark.sparkContext.defaultParallelism
    n_parts = max(
        min(total_size / part_bytes, _MAX_RANGES),
        min(total_size / _MIN_PART_BYTES, 3 * parallelism),
    )
    parts_per_shard = math.ceil(n_parts / n_shards)
    n_ranges = n_shards * max(_RANGES_PER_SHARD, _RANGES_PER_PART * parts_per_shard)
    target_size = total_size / min(n_ranges, _MAX_RANGES)

    splitters, range_stats = _subdivide_ranges(key_stats, target_size)
    n_pieces = np.where(
        range_stats["size"] > 2 * target_size,
        np.ceil(range_stats["size"] / target_size),
        1,
    )
    n_pieces = np.clip(range_stats["rows"], 1, n_pieces).astype(np.int64)
    piece_sizes = np.repeat(range_stats["size"] / n_pieces, n_pieces)
    midpoints = (np.cumsum(piece_sizes) - piece_sizes / 2) / total_size
    last_part = n_shards * parts_per_shard - 1
    part_ids = np.minimum(midpoints * (last_part + 1), last_part).astype(np.int32)
    return Partitioning(
        splitters, counts_to_offsets(n_pieces), part_ids, n_shards, parts_per_shard
    )


def _subdivide_ranges(
    key_stats: DataFrame, target_size: float
) -> tuple[list[int], dict[str, np.ndarray]]:
    """Sample, split and measure until every multi-key range is at most twice `target_size`."""
    splitters = []
    pending_keys = key_stats
    has_multiple_majors = np.ones(1)
    for attempt in count():
        uniform_hash = F.xxhash64("major", "minor", F.lit(attempt)) / 2.0**64 + 0.5
        sampled_keys = pending_keys.filter(
            uniform_hash * (target_size / _SAMPLES_PER_RANGE) <= F.col("size")
        )
        sample = sampled_keys.select("major", "minor", "size").toArrow()
        new_splitters = _quantile_boundaries(
            sample, splitters, has_multiple_majors, target_size
        )
        splitters = sorted(
            {*splitters, *(key for key in new_splitters if key < 1 << 128)}
        )

        keys_with_range = key_stats.withColumn("range", _range_number(splitters))
        range_stats = _measure(keys_with_range, len(splitters) + 1)
        oversized = np.flatnonzero(
            (range_stats["size"] > 2 * target_size) & (range_stats["keys"] > 1)
        )
        if not len(oversized):
            return splitters, range_stats
        pending_keys = keys_with_range.filter(F.col("range").isin(oversized.tolist()))
        has_multiple_majors = range_stats["mixed"]


def _quantile_boundaries(
    sample: pa.Table,
    splitters: list[int],
    has_multiple_majors: np.ndarray,
    target_size: float,
) -> Iterator[int]:
    """Yield new splitters about `target_size` apart, and on both sides of any key that exceeds it.

    A range that still contains multiple `major` values is only split between those values.
    """
    weights = Counter()
    for major, minor, size in zip(*sample.to_pydict().values()):
        key = (major + _SIGN_BIT) << 64 | (minor + _SIGN_BIT)
        width = 1 << 64 if has_multiple_majors[bisect_right(splitters, key)] else 1
        weights[key - key % width, width] += max(size, target_size / _SAMPLES_PER_RANGE)
    running_weight = 0.0
    for (start_key, width), weight in sorted(weights.items()):
        if running_weight + weight > target_size:
            yield start_key
            running_weight = 0.0
        running_weight += weight
        if weight > target_size:
            yield start_key + width


def _measure(keys_with_range: DataFrame, n_ranges: int) -> dict[str, np.ndarray]:
    range_stats = keys_with_range.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
        F.count("*").alias("keys"),
        (F.min("major") < F.max("major")).cast("long").alias("mixed"),
    )
    table = range_stats.toArrow()
    return {
        name: np.bincount(table["range"].to_numpy(), table[name].to_numpy(), n_ranges)
        for name in range_stats.columns[1:]
    }


def _as_bytes(keys: list[int]) -> np.ndarray:
    return np.array([key.to_bytes(16, "big") for key in keys], "S16")


def _range_numbers(
    splitters: np.ndarray, major: pa.Array, minor: pa.Array
) -> np.ndarray:
    unsigned_keys = np.column_stack([major, minor]).view(np.uint64) ^ np.uint64(
        _SIGN_BIT
    )
    return np.searchsorted(
        splitters, unsigned_keys.astype(">u8").view("S16").ravel(), "right"
    )


def _range_number(splitters: list[int]) -> Column:
    packed_splitters = _as_bytes(splitters)

    @F.arrow_udf("long")
    def assign_range(major: pa.Array, minor: pa.Array) -> pa.Array:
        return pa.array(_range_numbers(packed_splitters, major, minor))

    return assign_range("major", "minor")
