"""Mean-centered expression vectors for each sample, the input to all multivariate analyses.

Neither the number of samples nor the number of clusters is limited. The matrix is materialized once,
as square tiles that fit in task memory. Models are narrow tables keyed by cluster or sample, and are
joined to the tiles. The driver collects only aggregates, whose size is independent of both counts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.functions.numeric import integer_divide
from probeloom.operators.expression import index_by_key
from probeloom.operators.groups import estimate_task_count
from probeloom.operators.joins import broadcast_if_small, broadcast_within_limit
from probeloom.settings import MAX_MEMORY_ROWS
from probeloom.sources.scratch import materialize

_TALL_SCHEMA = "index bigint, values array<double>"
_TILES_PER_FILE = 4


@dataclass(frozen=True)
class Tall:
    """A tall-and-skinny `length` by `width` matrix, backed by a DataFrame of (index, values)."""

    rows: DataFrame
    length: int
    width: int

    def stored(self) -> "Tall":
        return replace(self, rows=materialize(self.rows))

    def beside(self, other: "Tall") -> "Tall":
        joined = self.rows.join(other.rows.toDF("index", "more"), "index")
        concatenated = joined.select(
            "index", F.concat("values", "more").alias("values")
        )
        return Tall(concatenated, self.length, self.width + other.width)

    def map(
        self, func: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int
    ) -> "Tall":
        """Apply `func(rows, indexes)` to each batch of rows."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = func(as_matrix(batch["values"]), batch["index"].to_numpy())
                yield pa.record_batch(
                    {"index": batch["index"], "values": as_lists(values)}
                )

        return Tall(self.rows.mapInArrow(map_batches, _TALL_SCHEMA), self.length, width)

    def times(self, local_matrix: np.ndarray) -> "Tall":
        return self.map(lambda rows, _: rows @ local_matrix, local_matrix.shape[1])

    def total(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `func` to each batch of rows and return the flattened element-wise sum."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.ravel(
                sum((func(as_matrix(batch["values"])) for batch in batches), 0.0)
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "term": sums})

        partial_sums = self.rows.mapInArrow(sum_partition, "place bigint, term double")
        return (
            partial_sums.groupBy("place")
            .sum("term")
            .toArrow()
            .sort_by("place")[1]
            .to_numpy()
        )

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix of the columns."""
        return self.total(lambda rows: rows.T @ rows).reshape(self.width, self.width)


def orthonormalizer(gram: np.ndarray) -> np.ndarray:
    """Compute an orthonormalizing transform from a Gram matrix, dropping dependent directions."""
    norms = np.sqrt(np.diag(gram))
    scales = np.divide(1, norms, out=np.zeros(len(gram)), where=norms > 1e-150)
    eigenvalues, eigenvectors = np.linalg.eigh(gram * scales * scales[:, None])
    is_nonzero = eigenvalues > 1e-9
    return (
        scales[:, None] * eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    )


@dataclass(frozen=True)
class SampleVectors:
    """One vector per sample, centered on each cluster's mean, with missing values filled with 0.

    `samples` (sample, n_values, squares, index) and `features` (transcript_cluster, mean, index)
    index the rows and columns. `cells` (sample, transcript_cluster, value) holds the centered values
    in long format. `tiles` (band, block, rows) holds them densely, `side` samples by `side` clusters.
    """

    cells: DataFrame
    tiles: DataFrame
    samples: DataFrame
    features: DataFrame
    n_samples: int
    n_features: int
    side: int

    @classmethod
    def build(cls, expression: DataFrame) -> "SampleVectors":
        spark = expression.sparkSession
        values = materialize(expression)
        means = values.groupBy("transcript_cluster").agg(F.avg("value").alias("mean"))
        features, n_features = index_by_key(means, "transcript_cluster", "index")
        cells = values.join(
            broadcast_if_small(features), "transcript_cluster"
        ).selectExpr(
            "sample", "transcript_cluster", "value - mean AS value", "index AS column"
        )
        sample_aggs = F.count("*").alias("n_values"), F.sum(F.col("value") ** 2).alias(
            "squares"
        )
        samples, n_samples = index_by_key(
            cells.groupBy("sample").agg(*sample_aggs), "sample", "index"
        )

        side = math.isqrt(MAX_MEMORY_ROWS.get(spark))
        n_bands = math.ceil(n_samples / side)
        n_blocks = math.ceil(n_features / side)
        # Add a zero entry to every tile so that tiles without any values are still created.
        placeholders = spark.range(n_bands * n_blocks).selectExpr(
            f"id div {n_blocks} * {side}", f"id % {n_blocks} * {side}", "0D"
        )

        def build_tile(key: tuple, entries: pa.Table) -> pa.Table:
            row_offset, col_offset = (part.as_py() * side for part in key)
            tile = np.zeros(
                (min(side, n_samples - row_offset), min(side, n_features - col_offset))
            )
            coords = (
                entries["index"].to_numpy() - row_offset,
                entries["column"].to_numpy() - col_offset,
            )
            np.add.at(tile, coords, entries["value"].to_numpy())
            rows = pa.ListArray.from_arrays([0, len(tile)], as_lists(tile))
            return entries.select(["band", "block"])[:1].append_column("rows", rows)

        tiles = (
            cells.join(broadcast_if_small(samples), "sample")
            .select("index", "column", "value")
            .union(placeholders)
            .selectExpr("*", f"index div {side} AS band", f"column div {side} AS block")
            .repartition(
                estimate_task_count(spark, n_samples * n_features), "band", "block"
            )
            .groupBy("band", "block")
            .applyInArrow(
                build_tile, "band bigint, block bigint, rows array<array<double>>"
            )
        )
        tiles = materialize(tiles, _TILES_PER_FILE)
        return cls(
            cells.drop("column"), tiles, samples, features, n_samples, n_features, side
        )

    def times(self, per_feature: Tall) -> Tall:
        """Compute `X @ per_feature`, where X is the sample-by-feature matrix."""
        return self._product(per_feature, transposed=False)

    def transposed_times(self, per_sample: Tall) -> Tall:
        """Compute `X.T @ per_sample`, where X is the sample-by-feature matrix."""
        return self._product(per_sample, transposed=True)

    def _product(self, factor: Tall, transposed: bool) -> Tall:
        side, (join_key, output_key) = self.side, (
            ("band", "block") if transposed else ("block", "band")
        )
        factor_blocks = factor.rows.groupBy(
            integer_divide(F.col("index"), side).alias(join_key)
        ).agg(
            F.sort_array(F.collect_list(F.struct("index", "values")))["values"].alias(
                "strip"
            )
        )

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows, factor_block in zip(
                    batch[output_key], batch["rows"], batch["strip"]
                ):
                    tile = as_matrix(rows.values)
                    partial_product = (tile.T if transposed else tile) @ as_matrix(
                        factor_block.values
                    )
                    indexes = block_id.as_py() * side + np.arange(len(partial_product))
                    yield pa.record_batch(
                        {"index": indexes, "values": as_lists(partial_product)}
                    )

        sum_exprs = ", ".join(
            f"sum(values[{column}])" for column in range(factor.width)
        )
        product = (
            self.tiles.join(
                broadcast_within_limit(factor_blocks, 8 * factor.length * factor.width),
                join_key,
            )
            .mapInArrow(multiply_tiles, _TALL_SCHEMA)
            .groupBy("index")
            .agg(F.expr(f"array({sum_exprs})").cast("array<double>").alias("values"))
        )
        n_rows = self.n_features if transposed else self.n_samples
        return Tall(product, n_rows, factor.width).stored()


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2-D NumPy array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
