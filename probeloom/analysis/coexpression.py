"""Find modules of transcript clusters whose expression is correlated across samples.

The correlation sums are computed as matrix products. Values are shuffled once into bands of
samples, stored with one Parquet column per block of clusters. For each pair of blocks, tasks read
only those columns and accumulate the products over their bands, so only partial sums are shuffled.
Cluster pairs are never materialized as rows: correlations are reduced within the task to link
counts and a small edge set with the same connectivity.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.analysis.vectors import as_lists, as_matrix
from probeloom.functions.numeric import integer_divide
from probeloom.operators.connectivity import connected_components
from probeloom.operators.expression import index_by_key
from probeloom.operators.groups import estimate_task_count
from probeloom.operators.joins import broadcast_if_small
from probeloom.session import arrow_batch_size, map_concurrently
from probeloom.settings import MAX_MEMORY_ROWS
from probeloom.sources.scratch import materialize, scratch_path

_CLUSTER = "transcript_cluster"
_EDGE_SCHEMA = "node bigint, other bigint, n_links bigint"

# With this many samples per cluster in a block, a task's partial sums are 1/20 of its input size.
_ARRAYS_PER_CLUSTER_AND_TASK = 60

# Arrow batch size for bands, which keeps Python worker memory independent of the sample count.
_BATCH_BYTES = 4 * 1024 * 1024

# Partial sums are merged in stripes of this many clusters.
_STRIPE_SIZE = 50

# A variance below this fraction of the mean square is treated as rounding error on a constant.
_VARIANCE_TOLERANCE = 1e-12


def _moments(x: np.ndarray, y: np.ndarray) -> Iterator[np.ndarray]:
    """Return the six Pearson correlation sums for each column pair, over pairwise-complete rows."""
    has_x = np.isfinite(x).astype(float)
    has_y = np.isfinite(y).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    factors = (
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x * x, has_y),
        (has_x, y * y),
        (x, y),
    )
    return (left.T @ right for left, right in factors)


def _is_correlated(
    sums: list[np.ndarray], min_samples: int, min_correlation: float
) -> np.ndarray:
    n, x, y, xx, yy, xy = sums
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    scaled_cov = n * xy - x * y
    return (
        (n >= min_samples)
        & (scaled_var_x > _VARIANCE_TOLERANCE * n * xx)
        & (scaled_var_y > _VARIANCE_TOLERANCE * n * yy)
        & (scaled_cov**2 >= min_correlation**2 * scaled_var_x * scaled_var_y)
    )


def _contract_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return each linked node with its degree and the smallest node in its connected component."""
    nodes, endpoints, degrees = np.unique(
        [left, right], return_inverse=True, return_counts=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, endpoints.ravel(), roots[endpoints[::-1].ravel()])
        roots = roots[roots]
    return pa.record_batch({"node": nodes, "other": nodes[roots], "n_links": degrees})


def _build_band_matrices(
    values: DataFrame, nodes: DataFrame, n_blocks: int, block_size: int
) -> DataFrame:
    """Return one row per band, with `block_<n>` as a sample-by-cluster matrix (NaN if missing)."""
    spark = values.sparkSession
    samples, _ = index_by_key(values.select("sample").distinct(), "sample", "row")
    rows_per_band = max(1, block_size // n_blocks)

    def pack_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, n_rows = np.full((n_blocks, rows_per_band, block_size), np.nan), 0
        for batch in batches:
            rows = batch["row"].to_numpy() % rows_per_band
            nodes = batch["node"].to_numpy()
            band[nodes // block_size, rows, nodes % block_size] = batch[
                "value"
            ].to_numpy()
            n_rows = max(n_rows, rows.max() + 1)
        blocks = (as_lists(block[:n_rows].reshape(1, -1)) for block in band)
        yield pa.record_batch({f"block_{n}": block for n, block in enumerate(blocks)})

    return materialize(
        values.join(broadcast_if_small(nodes), _CLUSTER)
        .join(broadcast_if_small(samples), "sample")
        .selectExpr(
            "node", "row", f"row div {rows_per_band} AS band", "value - mean AS value"
        )
        .repartition(estimate_task_count(spark, values.count()), "band")
        .groupBy("band")
        .applyInArrow(
            pack_band, ", ".join(f"block_{n} array<double>" for n in range(n_blocks))
        )
    )


def _compute_partial_moments(
    bands: DataFrame, low: int, high: int, block_size: int
) -> DataFrame:
    """Compute per-task `_moments` between every cluster in block `low` and all of block `high`."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((block_size, 6 * block_size))
        for batch in batches:
            x, y = (
                block.flatten().to_numpy().reshape(-1, block_size)
                for block in batch.columns
            )
            for total, moment in zip(np.hsplit(sums, 6), _moments(x, y)):
                total += moment
        yield from pa.table(
            {"left": np.arange(block_size), "sums": as_lists(sums)}
        ).to_batches(_STRIPE_SIZE)

    block_pair = bands.select(f"block_{low}", f"block_{high}").toDF("low", "high")
    return block_pair.mapInArrow(accumulate_moments, "left bigint, sums array<double>")


def find_modules(
    expression: DataFrame, min_correlation: float = 0.7, min_samples: int = 10
) -> DataFrame:
    """(transcript_cluster, module, module_size, n_links); a module is named by its first member.

    Two clusters are linked if enough arrays have values for both, and the magnitude of the
    correlation over exactly those arrays reaches the minimum. Modules are chains of links.
    """
    spark = expression.sparkSession
    values = materialize(expression)
    clusters = values.groupBy(_CLUSTER).agg(
        F.avg("value").alias("mean"), F.count("*").alias("n")
    )
    nodes, n_nodes = index_by_key(
        clusters.filter(F.col("n") >= min_samples), _CLUSTER, "node"
    )
    block_size = max(1, min(n_nodes, math.isqrt(MAX_MEMORY_ROWS.get(spark))))
    n_blocks = max(1, math.ceil(n_nodes / block_size))
    n_samples = clusters.agg(F.max("n")).first()[0] or 1
    n_tasks = math.ceil(n_samples / (_ARRAYS_PER_CLUSTER_AND_TASK * block_size))
    bands = _build_band_matrices(values, nodes, n_blocks, block_size).coalesce(n_tasks)
    edges_path = scratch_path(spark, "edges")

    def write_edges(block_ids: tuple[int, int]) -> None:
        low, high = block_ids

        def reduce_to_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((_STRIPE_SIZE, 6 * block_size))
            for batch in batches:
                stripe, offsets = np.divmod(batch["left"].to_numpy(), _STRIPE_SIZE)
                np.add.at(sums, offsets, as_matrix(batch["sums"]))
            left, right = np.nonzero(
                _is_correlated(np.hsplit(sums, 6), min_samples, min_correlation)
            )
            left = left + stripe[0] * _STRIPE_SIZE + low * block_size
            right = right + high * block_size
            yield _contract_edges(left[left < right], right[left < right])

        (
            _compute_partial_moments(bands, low, high, block_size)
            .withColumn("stripe", integer_divide(F.col("left"), _STRIPE_SIZE))
            .groupBy("stripe")
            .applyInArrow(reduce_to_edges, _EDGE_SCHEMA)
            .write.parquet(f"{edges_path}/blocks={low}-{high}")
        )

    with arrow_batch_size(spark, _BATCH_BYTES):
        map_concurrently(
            spark, write_edges, combinations_with_replacement(range(n_blocks), 2)
        )
    return _describe_modules(
        clusters, nodes, spark.read.schema(_EDGE_SCHEMA).parquet(edges_path)
    )


def _describe_modules(
    clusters: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    members = connected_components(edges.select("node", "other"))
    module_names = nodes.select(
        F.col("node").alias("component"), F.col(_CLUSTER).alias("module")
    )
    module_sizes = members.groupBy("component").agg(F.count("*").alias("module_size"))
    modules = module_sizes.join(module_names, "component")
    linked_clusters = (
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(members, "node")
        .join(modules, "component")
        .join(nodes.select("node", _CLUSTER), "node")
    )
    return clusters.join(linked_clusters, _CLUSTER, "left").select(
        _CLUSTER,
        F.coalesce("module", _CLUSTER).alias("module"),
        F.coalesce("module_size", F.lit(1)).alias("module_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
