"""Find connected components within candidate groups without materializing all pairs.

Each task compares the members of a tile in memory, skips pairs that are already connected, and
returns only a spanning forest. A typical group fits in one tile. An oversized group takes two steps:

1. Hash-partition it into blocks, replicating one member of its largest component (the pivot) to
   every block. Repeat with a new seed as long as this halves the number of members outside that
   component. This connects a large cluster of near-duplicates with linear work.
2. Compare the members still outside the largest component against all blocks, so no edge is
   missed. The caller may first prune members that provably have no match.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.operators.connectivity import connected_components
from probeloom.operators.groups import join_lookup
from probeloom.operators.joins import broadcast_if_small, materialize_lookup
from probeloom.sources.scratch import materialize

# Returns whether each pair of row indices matches. All pairs from one tile share their first row.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_BATCH_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Linker:
    """Links matching members of candidate groups, in blocks of about `block_bytes` bytes.

    `prepare` builds a pair predicate from the payloads and tile indices of a batch of complete
    tiles. `hopeless` is an optional pruning function: it takes a DataFrame with an `id` column and
    returns the ids that cannot match any of the others.
    """

    prepare: Callable[[pa.Array, np.ndarray], PairPredicate]
    block_bytes: int
    hopeless: Callable[[DataFrame], DataFrame] | None = None

    def components(self, members: DataFrame, payloads: DataFrame) -> DataFrame:
        """Return (node, component) for each id that matches another id in one of its groups.

        `members` is a materialized table of (group, id, n_bytes), and `payloads` has (id, payload).
        """
        unresolved = members.withColumns({"label": F.col("id"), "main": F.col("id")})
        components, n_outside_main = None, math.inf
        for seed in count():
            oversized_groups = self._crowded(unresolved)
            if oversized_groups.isEmpty():
                return self._connect(
                    unresolved.withColumn("tile", F.col("group")), payloads, components
                )
            with_block_counts = join_lookup(
                unresolved, oversized_groups, ["group"], "left"
            )
            components = self._connect(
                _assign_tiles(with_block_counts, seed), payloads, components
            )
            unresolved = _find_unresolved_members(
                with_block_counts.filter("n_blocks IS NOT NULL")
                .join(
                    broadcast_if_small(components), F.col("id") == F.col("node"), "left"
                )
                .select(*members.columns, F.coalesce("component", "id").alias("label"))
            )
            prev_count = n_outside_main
            n_outside_main = unresolved.filter("label != main").count()
            if not 0 < n_outside_main < prev_count / 2:
                break
        if self.hopeless and n_outside_main:
            pruned_ids = materialize_lookup(
                self.hopeless(unresolved.select("id").distinct())
            )
            unresolved = _find_unresolved_members(
                unresolved.drop("main").join(pruned_ids, "id", "left_anti")
            )
        if unresolved.isEmpty():
            return components
        return self._connect(self._remaining_tiles(unresolved), payloads, components)

    def _blocks(self, n_bytes: Column) -> Column:
        return F.ceil(n_bytes / self.block_bytes)

    def _crowded(self, members: DataFrame) -> DataFrame:
        """Return (group, n_blocks, pivot) for the groups that exceed one block."""
        group_stats = members.groupBy("group").agg(
            self._blocks(F.sum("n_bytes")).alias("n_blocks"),
            F.min(F.when(F.col("label") == F.col("main"), F.col("id"))).alias("pivot"),
        )
        return materialize(group_stats.filter("n_blocks > 1"))

    def _remaining_tiles(self, unresolved: DataFrame) -> DataFrame:
        """Pair each block outside the largest component with every block in its group."""
        in_main = F.col("label") == F.col("main")
        size = F.col("n_bytes")
        block_counts = unresolved.groupBy("group").agg(
            self._blocks(F.sum(F.when(~in_main, size))).alias("outer"),
            self._blocks(F.sum(F.when(in_main, size))).alias("inner"),
        )
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        pair_cols = ("block", "partner")
        block = F.when(in_main, n_outer + _hash_to_block(n_inner)).otherwise(
            _hash_to_block(n_outer)
        )
        n_partners = F.when(in_main, n_outer).otherwise(n_outer + n_inner)
        return (
            join_lookup(unresolved, materialize(block_counts), ["group"])
            .withColumn("block", block)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
            .withColumn(
                "tile", F.xxhash64("group", F.least(*pair_cols), F.greatest(*pair_cols))
            )
        )

    def _connect(
        self,
        tiles: DataFrame,
        payloads: DataFrame,
        known_components: DataFrame | None = None,
    ) -> DataFrame:
        prepare = self.prepare

        def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _spanning_forest(batch, prepare) for batch in _rebatch_by_tile(batches)
            )

        tile_assignments = materialize_lookup(
            tiles.select("tile", "id", "label", "n_bytes")
        )
        forest = (
            payloads.join(tile_assignments, "id")
            .repartition("tile")
            .sortWithinPartitions("tile", "label", "id")
            .mapInArrow(link_batches, "node bigint, other bigint")
        )
        edges = forest if known_components is None else forest.union(known_components)
        return materialize(connected_components(materialize(edges)))


def _hash_to_block(n_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("group", "id", F.lit(seed)), n_blocks)


def _assign_tiles(members: DataFrame, seed: int) -> DataFrame:
    """Add a `tile` column. Members of an oversized group must carry its `n_blocks` and `pivot`."""
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    pivot_blocks = F.when(
        F.col("id") == F.col("pivot"), F.sequence(F.lit(0), n_blocks - 1)
    )
    block = F.explode(pivot_blocks.otherwise(F.array(_hash_to_block(n_blocks, seed))))
    return members.withColumn("block", block).withColumn(
        "tile", F.xxhash64("group", "block")
    )


def _find_unresolved_members(labeled_members: DataFrame) -> DataFrame:
    """Return the members of groups that span multiple components, with the largest as `main`."""
    component_sizes = labeled_members.groupBy("group", "label").count()
    groups = component_sizes.groupBy("group").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"),
        F.count("*").alias("count"),
    )
    unresolved_groups = materialize(groups.filter("count > 1").drop("count"))
    return materialize(join_lookup(labeled_members, unresolved_groups, ["group"]))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches without splitting any tile."""
    pending_tile = None
    for batch in batches:
        rows = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        tile_starts = np.flatnonzero(_run_start_mask(rows["tile"].to_numpy()))
        batch_ids = np.cumsum(rows["n_bytes"].to_numpy())[tile_starts] // _BATCH_BYTES
        offsets = np.union1d(
            tile_starts[_run_start_mask(batch_ids)], tile_starts[-1:]
        ).tolist()
        yield from (rows[start:end] for start, end in pairwise(offsets))
        pending_tile = rows[offsets[-1] :]
    if pending_tile is not None:
        yield pending_tile


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _spanning_forest(
    batch: pa.RecordBatch, prepare: Callable[[pa.Array, np.ndarray], PairPredicate]
) -> pa.RecordBatch:
    """Return edges from each label to the smallest label connected to it within its tile.

    The loop is vectorized across tiles: each iteration compares every tile's next row with its
    later rows in other components. A tile is done as soon as its remaining rows are connected.
    """
    labels = batch["label"].to_numpy()
    is_tile_start = _run_start_mask(batch["tile"].to_numpy())
    tiles = np.cumsum(is_tile_start) - 1
    pending = np.arange(len(batch))
    predicate = prepare(batch["payload"], tiles)
    roots = np.maximum.accumulate(
        np.where(is_tile_start | _run_start_mask(labels), pending, 0)
    )
    while len(pending):
        is_pivot = _run_start_mask(tiles[pending])
        pivots = pending[is_pivot][np.cumsum(is_pivot) - 1]
        disconnected = roots[pivots] != roots[pending]
        left = pivots[disconnected]
        right = pending[disconnected]
        if not len(left):
            break
        matched = predicate(left, right)
        if matched.any():
            roots_to_merge = roots[np.append(left[matched], right[matched])]
            min_roots = np.full(tiles[-1] + 1, len(batch))
            np.minimum.at(min_roots, tiles[roots_to_merge], roots_to_merge)
            roots = np.where(np.isin(roots, roots_to_merge), min_roots[tiles], roots)
        pending = pending[~is_pivot & np.isin(pivots, left)]
    edges = np.unique(
        np.column_stack([labels, labels[roots]])[labels != labels[roots]], axis=0
    )
    return pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})
