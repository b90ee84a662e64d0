"""Exact k-nearest-neighbor search over samples, using low-dimensional projections for pruning.

A projection holds a sample's scores on the principal axes and the norm of its residual. The
distance between two projections is a lower bound on the distance between the samples. Samples are
sorted along the first axis and partitioned into blocks (Friedman, Baskett and Shustek 1975).

1. Take the nearest projections in a sample's own and adjacent blocks as initial candidates. Their
   exact distances give the sample a tight search radius.
2. Search the blocks within that radius for the projections that fall inside it.
3. Compute exact distances for those candidates only, one block of clusters at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from probeloom.analysis.components import compute_principal_axes
from probeloom.analysis.vectors import SampleVectors, as_lists, as_matrix
from probeloom.functions.numeric import integer_divide
from probeloom.operators.ordering import with_position, with_running_sums
from probeloom.sources.scratch import materialize

_N_PROJECTION_AXES = 16
_DISTANCE_DIGITS = 10
_CANCELLATION_THRESHOLD = 1e-5

# A block pair compares query samples from the `home` block with targets from the `host` block.
_BLOCK_PAIR_KEYS = ["home", "host"]
_CANDIDATE_SCHEMA = "home bigint, host bigint, index bigint, asks boolean"
_PAIR_SCHEMA = (
    "home bigint, host bigint, index bigint, neighbor bigint, distance double"
)


def find_nearest_neighbors(expression: DataFrame, count: int = 3) -> DataFrame:
    """Return (sample, neighbor_rank, neighbor, distance), ranked by Euclidean distance, then name."""
    vectors = SampleVectors.build(expression)
    size = max(vectors.side, count + 1)
    projections = _project_vectors(vectors, size)

    adjacent_blocks = F.sequence(F.col("home") - 1, F.col("home") + 1)
    approx_pairs = _cogroup_block_pairs(
        projections, projections, adjacent_blocks
    ).applyInArrow(
        lambda guests, hosts: _find_nearest_projections(guests, hosts, count),
        _PAIR_SCHEMA,
    )
    unpivot_expr = "stack(2, index, true, neighbor, false) AS (index, asks)"
    seeds = (
        _select_top_neighbors(approx_pairs, count)
        .selectExpr(*_BLOCK_PAIR_KEYS, unpivot_expr)
        .distinct()
    )
    seed_pairs = materialize(
        _select_top_neighbors(_measure(vectors, seeds, count), count).drop(
            "neighbor_rank"
        )
    )
    radii = seed_pairs.groupBy("index").agg(
        F.max("distance").alias("radius"), F.collect_list("neighbor").alias("measured")
    )

    # Pad the radius to allow for rounding error in the projections.
    radius = F.col("radius") + 1e-6 * (1 + F.col("radius") + F.sqrt("squares"))
    queries = materialize(projections.join(radii, "index").withColumn("radius", radius))
    search_blocks = F.sequence(
        *(integer_divide(F.col(bound), size) for bound in ("first", "last"))
    )
    cogrouped = _cogroup_block_pairs(
        queries.join(_compute_search_bounds(queries), "index"),
        projections,
        search_blocks,
    )
    candidates = cogrouped.applyInArrow(
        _find_candidates_within_radius, _CANDIDATE_SCHEMA
    )
    pairs = seed_pairs.union(_measure(vectors, candidates, count)).groupBy(
        "index", "neighbor"
    )
    nearest = _select_top_neighbors(
        pairs.agg(F.min("distance").alias("distance")), count
    )

    sample_names = vectors.samples.select("index", "sample")
    distance = F.when(F.col("distance") < _CANCELLATION_THRESHOLD, 0.0).otherwise(
        F.col("distance")
    )
    return (
        nearest.join(sample_names, "index")
        .join(sample_names.toDF("neighbor", "name"), "neighbor")
        .select("sample", "neighbor_rank", "name", distance)
        .toDF("sample", "neighbor_rank", "neighbor", "distance")
    )


def _project_vectors(vectors: SampleVectors, size: int) -> DataFrame:
    """Return (index, summary, score, squares, home), in blocks of `size` samples ordered by score."""
    scores = vectors.times(
        compute_principal_axes(vectors, _N_PROJECTION_AXES, tolerance=0.5).loadings
    ).rows
    explained = F.aggregate(
        "values", F.lit(0.0), lambda acc, score: acc + score * score
    )
    residual_norm = F.sqrt(F.greatest(F.col("squares") - explained, F.lit(0.0)))
    projection = F.array_append("values", residual_norm)
    projections = vectors.samples.join(scores, "index").select(
        "index", projection.alias("summary"), projection[0].alias("score"), "squares"
    )
    ordered = with_position(materialize(projections), [], ["score", "index"])
    block_id = integer_divide(F.col("position") - 1, size).alias("home")
    return materialize(ordered.select(*projections.columns, block_id))


def _compute_search_bounds(queries: DataFrame) -> DataFrame:
    """Count the samples before each query's lower (`first`) and upper (`last`) score bound."""
    bounds = F.array(F.col("score") - F.col("radius"), F.col("score") + F.col("radius"))
    bound_events = queries.select("index", F.explode(bounds).alias("score"))
    events = bound_events.unionByName(queries.select("score"), allowMissingColumns=True)
    return (
        with_running_sums(
            events, [], ["score"], {"passed": F.isnull("index").cast("int")}
        )
        .where(F.isnotnull("index"))
        .groupBy("index")
        .agg(F.min("passed").alias("first"), F.max("passed").alias("last"))
    )


def _cogroup_block_pairs(
    queries: DataFrame, projections: DataFrame, blocks: Column
) -> PandasCogroupedOps:
    """Cogroup each block's queries with all projections in each target block they search."""
    query_rows = materialize(queries.withColumn("host", F.explode(blocks)))
    block_pairs = query_rows.select(_BLOCK_PAIR_KEYS).distinct()
    target_rows = projections.withColumnRenamed("home", "host").join(
        block_pairs, "host"
    )
    return query_rows.groupBy(_BLOCK_PAIR_KEYS).cogroup(
        target_rows.toDF(*target_rows.columns).groupBy(_BLOCK_PAIR_KEYS)
    )


def _select_top_neighbors(pairs: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("index").orderBy("distance", "neighbor")
    )
    return pairs.withColumn("neighbor_rank", rank).where(
        F.col("neighbor_rank") <= count
    )


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute squared distances by matrix product, recomputing close pairs to avoid cancellation."""
    squared_norms = (points**2).sum(axis=1)[:, None] + (targets**2).sum(axis=1)
    squares = squared_norms - 2 * points @ targets.T
    rows, columns = np.nonzero(squares < 1e-3 * squared_norms)
    for start in range(0, len(rows), len(points)):
        chunk = slice(start, start + len(points))
        differences = points[rows[chunk]] - targets[columns[chunk]]
        squares[rows[chunk], columns[chunk]] = (differences**2).sum(axis=1)
    return squares


def _projected_squared_distances(guests: pa.Table, hosts: pa.Table) -> np.ndarray:
    if not len(hosts):
        return np.empty((len(guests), 0))
    return _squared_distances(as_matrix(guests["summary"]), as_matrix(hosts["summary"]))


def _with_block_pair_keys(
    source: pa.Table | pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.Table:
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {name: pa.repeat(source[name][0], n_rows) for name in _BLOCK_PAIR_KEYS}
        | columns
    )


def _select_nearest_pairs(
    block_pair: pa.Table,
    asking: np.ndarray,
    others: np.ndarray,
    squares: np.ndarray,
    count: int,
) -> pa.Table:
    """Select the nearest targets for each query in `asking`. `others` must be in sample name order."""
    distances = np.sqrt(squares).round(_DISTANCE_DIGITS)
    distances[asking[:, None] == others] = np.inf
    order = np.argsort(distances, axis=1, kind="stable")[:, :count]
    rows, ranks = np.nonzero(np.isfinite(np.take_along_axis(distances, order, axis=1)))
    columns = order[rows, ranks]
    return _with_block_pair_keys(
        block_pair,
        index=asking[rows],
        neighbor=others[columns],
        distance=distances[rows, columns],
    )


def _find_nearest_projections(
    guests: pa.Table, hosts: pa.Table, count: int
) -> pa.Table:
    hosts = hosts.sort_by("index")
    query_indexes = guests["index"].to_numpy()
    target_indexes = hosts["index"].to_numpy()
    return _select_nearest_pairs(
        guests,
        query_indexes,
        target_indexes,
        _projected_squared_distances(guests, hosts),
        count,
    )


def _find_candidates_within_radius(guests: pa.Table, hosts: pa.Table) -> pa.Table:
    """Return the samples in any new pair whose projected distance is within the query's radius."""
    is_candidate = (
        _projected_squared_distances(guests, hosts)
        <= guests["radius"].to_numpy()[:, None] ** 2
    )
    for excluded in (guests["index"].to_numpy(), *as_matrix(guests["measured"]).T):
        is_candidate &= excluded[:, None] != hosts["index"].to_numpy()
    query_indexes = guests["index"].to_numpy()[is_candidate.any(axis=1)]
    indexes = np.append(
        query_indexes, hosts["index"].to_numpy()[is_candidate.any(axis=0)]
    )
    return _with_block_pair_keys(
        guests, index=indexes, asks=np.arange(len(indexes)) < len(query_indexes)
    )


def _measure(vectors: SampleVectors, guests: DataFrame, count: int) -> DataFrame:
    """Find exact nearest neighbors per block pair by summing squared distances over cluster blocks."""

    def compute_partial_distances(segments: pa.Table) -> pa.Table:
        segments = segments.sort_by("index")
        is_query = segments["asks"].to_numpy()
        indexes = segments["index"].to_numpy()
        points = as_matrix(segments["piece"])
        squares = _squared_distances(points[is_query], points[~is_query])
        arrays = {
            "asking": indexes[is_query],
            "others": indexes[~is_query],
            "squares": squares,
        }
        return _with_block_pair_keys(
            segments, **{k: as_lists(v.reshape(1, -1)) for k, v in arrays.items()}
        )

    def merge_partial_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        squares = 0
        for batch in batches:
            squares = squares + as_matrix(batch["squares"]).sum(axis=0)
        query_indexes = as_matrix(batch["asking"])[0]
        target_indexes = as_matrix(batch["others"])[0]
        squares = squares.reshape(len(query_indexes), len(target_indexes))
        yield from _select_nearest_pairs(
            batch, query_indexes, target_indexes, squares, count
        ).to_batches()

    segments = vectors.tiles.select(
        "band", "block", F.posexplode("rows").alias("row", "piece")
    )
    array_fields = "asking array<bigint>, others array<bigint>, squares array<double>"
    return (
        segments.withColumn("index", F.col("band") * vectors.side + F.col("row"))
        .join(guests, "index")
        .select(*guests.columns, "block", "piece")
        .groupBy(*_BLOCK_PAIR_KEYS, "block")
        .applyInArrow(
            compute_partial_distances, f"home bigint, host bigint, {array_fields}"
        )
        .groupBy(_BLOCK_PAIR_KEYS)
        .applyInArrow(merge_partial_distances, _PAIR_SCHEMA)
    )
