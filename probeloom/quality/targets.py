"""Quality checks for the per-target matrices used in summarization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeloom.functions.numeric import zero_small_values
from probeloom.operators.groups import compute_group_sizes
from probeloom.operators.joins import broadcast_if_small, materialize_lookup
from probeloom.operators.ordering import with_running_sums
from probeloom.operators.quantiles import group_medians
from probeloom.operators.summarization.options import PolishTable
from probeloom.operators.summarization.polish import median_polish
from probeloom.schema import Level, resolve_level
from probeloom.sources.scratch import materialize

# Number of hashes per layout. Each is truncated to 24 bits so that the sums cannot overflow.
_LAYOUT_HASHES = 5


def profile_target_sizes(normalized: DataFrame) -> DataFrame:
    """Return the matrix size of every target at both levels, ranked by samples times columns."""
    levels = [level.column for level in Level]
    rows = normalized.unpivot(["sample", "probe"], levels, "level", "target")
    keys = ["level", "target"]
    shapes = materialize(
        rows.groupBy(*keys, "sample")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_samples"),
            F.max("count").alias("n_columns"),
        )
        .withColumn("area", F.col("n_samples") * F.col("n_columns"))
    )
    probe_counts = rows.groupBy(*keys).agg(F.count_distinct("probe").alias("n_probes"))
    size_frequencies = shapes.groupBy("level", "area").count()
    ranks = with_running_sums(
        size_frequencies, ["level"], [F.desc("area")], {"so_far": F.col("count")}
    )
    total_rows = shapes.agg(F.sum("n_rows") / len(levels)).scalar()
    return (
        shapes.join(probe_counts, keys)
        .join(ranks, ["level", "area"])
        .select(
            *keys,
            "n_rows",
            "n_samples",
            "n_probes",
            "n_columns",
            (F.col("n_rows") / total_rows).alias("row_share"),
            (F.col("so_far") - F.col("count") + 1).alias("size_rank"),
        )
    )


def find_misaligned_samples(
    normalized: DataFrame, level: Level | str | None = None
) -> DataFrame:
    """Return samples whose probes for a target differ from that target's most common layout.

    Positional median polish mixes different probes in these rows. Layouts are compared by sums of
    probe hashes to avoid a row-level shuffle. Only mismatched samples are compared probe by probe.
    """
    target = resolve_level(normalized, level).column
    keys = [target, "sample"]
    hashes = (
        F.shiftright(F.xxhash64(F.lit(seed), "probe"), 40)
        for seed in range(_LAYOUT_HASHES)
    )
    layouts = materialize(
        normalized.groupBy(*keys).agg(
            F.array(*map(F.sum, hashes)).alias("layout"), F.count("*").alias("length")
        )
    )
    sort_key = F.struct(
        (-F.col("holders")).alias("rarity"), "sample", "layout", "length"
    )
    modal_layouts = materialize_lookup(
        layouts.groupBy(target, "layout", "length")
        .agg(F.count("*").alias("holders"), F.min("sample").alias("sample"))
        .groupBy(target)
        .agg(F.min(sort_key).alias("usual"))
    )
    misaligned = materialize(
        layouts.join(modal_layouts, target)
        .filter(F.col("layout") != F.col("usual.layout"))
        .select(*keys, "length", F.col("usual.length").alias("usual_length"))
    )

    def count_probes(samples: DataFrame) -> DataFrame:
        return (
            normalized.join(samples, keys, "left_semi").groupBy(*keys, "probe").count()
        )

    expected_counts = count_probes(modal_layouts.select(target, "usual.sample")).select(
        target, "probe", F.col("count").alias("usual_count")
    )
    shared_counts = (
        count_probes(broadcast_if_small(misaligned))
        .join(expected_counts, [target, "probe"])
        .groupBy(*keys)
        .agg(F.sum(F.least("count", "usual_count")).alias("shared"))
    )
    return (
        misaligned.join(shared_counts, keys, "left")
        .fillna(0, "shared")
        .select(
            *keys,
            (F.col("usual_length") - F.col("shared")).alias("n_lacking"),
            (F.col("length") - F.col("shared")).alias("n_extra"),
        )
    )


def score_residuals(
    normalized: DataFrame, level: Level | str | None = None
) -> DataFrame:
    """Return each array's median absolute polish residual and its ratio to the all-array median."""
    residuals = (
        median_polish(normalized, PolishTable.CELLS, level)
        .filter(F.isnotnull("residual"))
        .select("sample", F.abs("residual").alias("size"))
    )
    medians = group_medians(
        residuals, ["sample"], "size", compute_group_sizes(normalized, ["sample"])
    )
    spreads = materialize(
        medians.withColumnRenamed("median", "residual_spread").select(
            "sample", "n_values", *zero_small_values("residual_spread")
        )
    )
    overall = group_medians(
        spreads.withColumn("all", F.lit(True)), ["all"], "residual_spread"
    )
    median_spread = overall.select("median").scalar()
    return spreads.withColumn(
        "relative_spread", F.try_divide("residual_spread", median_spread)
    )
