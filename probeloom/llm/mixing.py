"""Mix sources to target weights using full copies and Pareto order sampling (Rosén 1997).

A source upsampled to 1.6 times its word count contributes every document once. The remaining 0.6
comes from a fixed-size sample: each document is ranked by the ratio of random odds to its inclusion
odds, and the lowest ranks are selected. The sample is stratified by length, which ties the fixed
document count to the target word count and preserves the source's length distribution.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probeloom.llm.corpus import text_or_empty
from probeloom.operators.groups import join_lookup
from probeloom.operators.joins import null_safe_join
from probeloom.operators.ordering import with_position
from probeloom.sources.scratch import materialize

_STRATUM = ["source", "size_class"]

# Document lengths within a size class differ by less than 20%.
_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class MixOptions:
    """Options for source mixing.

    `share` is the ratio of output size to corpus size. `max_copies` caps the copies per document.

    Within a stratum, inclusion probabilities are proportional to the column named by `priority`,
    or to document size if it is unset. Null, infinite and negative priorities are treated as zero.
    """

    share: float = 1.0
    max_copies: int = 2
    priority: str | None = None
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "the share must not be negative, and max_copies must be at least 1"
            )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling through `pattern` over the sorted sources, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_position(sources, [], [F.col("source").asc_nulls_last()])
    index = ((F.col("position") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source", F.lit([float(w) for w in pattern])[index].alias("weight")
    )


def compute_mix_decisions(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, copies) per row, with sizes in words.

    `weights` has columns (source, weight). Targets are proportional to weight. Any excess over a
    source's `max_copies` cap is redistributed to the other sources until no target exceeds its cap.

    A null source is treated like any other, and a source without a positive weight contributes
    nothing. A null or empty text has size 0 and gets only its source's full copies. Rows with the
    same id and size get the same rank, and are sampled together or not at all. Other columns are
    ignored, and empty input returns no rows.
    """
    metrics = materialize(docs.select(*_metric_columns(options)))
    decisions = _with_copies(
        metrics, _build_sampling_plan(metrics, weights, options), options
    )
    return decisions.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> DataFrame:
    """Repeat each document as often as `compute_mix_decisions` specifies, preserving all columns.

    The plan has one row per source and size class, so texts are not shuffled as long as it is small.
    """
    docs_with_metrics = docs.select(
        *_metric_columns(options), F.struct("*").alias("row")
    )
    plan = _build_sampling_plan(
        materialize(docs_with_metrics.drop("row")), weights, options
    )
    decisions = _with_copies(docs_with_metrics, plan, options)
    return decisions.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _metric_columns(options: MixOptions) -> list[Column]:
    size = F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")
    columns = [F.col("doc_id"), F.col("source"), size.alias("size")]
    if options.priority:
        priority = F.col(options.priority).cast("double")
        is_valid = (priority > 0) & (priority < float("inf"))
        columns.append(F.when(is_valid, priority).otherwise(0.0).alias("priority"))
    return columns


def _priority(options: MixOptions) -> Column:
    return F.col("priority" if options.priority else "size").cast("double")


def _with_size_class(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(
        "size_class", F.floor(F.log2("size") * _CLASSES_PER_DOUBLING)
    )


def _build_sampling_plan(
    metrics: DataFrame, weights: DataFrame, options: MixOptions
) -> DataFrame:
    """Return one row per stratum, with its source's target and its inclusive rank cutoff."""
    stratified = _with_size_class(metrics)
    priority = _priority(options)
    weighted_mean_size = F.try_divide(F.sum(priority * F.col("size")), F.sum(priority))
    strata = materialize(
        stratified.groupBy(*_STRATUM).agg(
            F.count("*").alias("n_docs"),
            F.sum("size").alias("words"),
            F.sum(priority).alias("total_priority"),
            F.coalesce(weighted_mean_size, F.avg("size")).alias("drawn_size"),
        )
    )
    allocations = materialize(
        _allocate_samples(strata, _targets(strata, weights, options))
    )
    candidates = join_lookup(stratified, allocations, _STRATUM, count="n_docs").filter(
        "n_drawn > 0"
    )
    cutoffs = _compute_rank_cutoffs(
        candidates.select(
            *_STRATUM, "n_docs", "n_drawn", _pareto_rank(options).alias("rank")
        )
    )
    return materialize(null_safe_join(allocations, cutoffs, _STRATUM, "left"))


def _targets(strata: DataFrame, weights: DataFrame, options: MixOptions) -> DataFrame:
    """Return (source, source_size, target), allocating target word counts by water-filling."""
    sizes = strata.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(null_safe_join(sizes, weights, ["source"], "left"))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size").cast("double") * options.max_copies
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (options.share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if not next_level > level:
            target = F.least(weight * level, cap)
            return sources.select("source", "source_size", target.alias("target"))
        level = next_level


def _allocate_samples(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each stratum's number of full `copies` and its sample size `n_drawn`.

    Strata are processed in descending order of document length, carrying the rounding error
    forward. A source has at most 128 strata, since a text has fewer than 2**31 words.
    """
    stratum_stats = F.struct(
        "size_class", "n_docs", "words", "total_priority", "drawn_size"
    )
    longest_first = F.sort_array(F.collect_list(stratum_stats), asc=False)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        word_budget = acc["owed"] + (rate - F.floor(rate)) * stratum["words"]
        target_count = F.round(F.try_divide(word_budget, stratum["drawn_size"])).cast(
            "long"
        )
        sample_size = F.least(F.greatest(target_count, F.lit(0)), stratum["n_docs"])
        allocated_words = F.least(sample_size * stratum["drawn_size"], stratum["words"])
        sample_sizes = F.concat(acc["n_drawn"], F.array(sample_size))
        return F.struct(
            (word_budget - allocated_words).alias("owed"), sample_sizes.alias("n_drawn")
        )

    initial_state = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<long>").alias("n_drawn")
    )
    strata_by_source = strata.groupBy("source").agg(longest_first.alias("strata"))
    return (
        null_safe_join(strata_by_source, targets, ["source"])
        .withColumn("copies", F.floor(rate).cast("int"))
        .withColumn(
            "n_drawn", F.aggregate("strata", initial_state, allocate_stratum)["n_drawn"]
        )
        .select(*targets.columns, "copies", F.inline(F.arrays_zip("strata", "n_drawn")))
        .select(*targets.columns, "copies", "strata.*", "n_drawn")
    )


def _pareto_rank(options: MixOptions) -> Column:
    """Return the Pareto rank Q in the order-preserving form Q / (1 + Q), plus a tie-breaking hash.

    A document whose inclusion probability reaches 1 has rank 0, so it is always selected.
    """
    row_hash = F.xxhash64(F.lit(options.seed), "doc_id", "size")
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    raw_prob = F.try_divide(F.col("n_drawn") * _priority(options), "total_priority")
    inclusion_prob = F.least(
        F.coalesce(raw_prob, F.col("n_drawn") / F.col("n_docs")), F.lit(1.0)
    )
    q_num = uniform * (1 - inclusion_prob)
    q_denom = (1 - uniform) * inclusion_prob
    return F.struct((q_num / (q_num + q_denom)).alias("order"), row_hash.alias("tie"))


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the `n_drawn`-th lowest rank of each stratum without sorting the whole stratum.

    A histogram locates the bin containing the cutoff, and only that bin is sorted. For n documents,
    each step processes about sqrt(n) rows in a single task.
    """
    n_bins = F.ceil(F.sqrt("n_docs"))
    rank_value = F.col("rank.order")
    # Many ranks may be exactly 0 or 1. To avoid skew, spread them below 0 and above 1 by tie-breaker.
    jittered_rank = F.when(
        rank_value.isin(0.0, 1.0), 2 * rank_value - 0.5 + F.col("rank.tie") / 2.0**65
    )
    binned = ranked.withColumn(
        "bin", F.floor(F.coalesce(jittered_rank, rank_value) * n_bins)
    )
    cutoff_bins = materialize(_select_nth_lowest(binned, "bin"))
    candidates = join_lookup(binned.drop("n_drawn"), cutoff_bins, [*_STRATUM, "bin"])
    return _select_nth_lowest(candidates, "rank").select(
        *_STRATUM, F.col("rank").alias("cutoff")
    )


def _select_nth_lowest(df: DataFrame, value_col: str) -> DataFrame:
    """Return each stratum's `n_drawn`-th lowest value, reducing `n_drawn` by the rows below it."""
    counts = df.groupBy(*_STRATUM, "n_drawn", value_col).count()
    n_below = F.sum("count").over(
        Window.partitionBy(*_STRATUM).orderBy(value_col)
    ) - F.col("count")
    remaining = counts.withColumn("n_drawn", F.col("n_drawn") - n_below)
    return remaining.filter("n_drawn BETWEEN 1 AND count").drop("count")


def _with_copies(metrics: DataFrame, plan: DataFrame, options: MixOptions) -> DataFrame:
    is_sampled = F.coalesce(_pareto_rank(options) <= F.col("cutoff"), F.lit(False))
    metrics_with_plan = join_lookup(
        _with_size_class(metrics), plan, _STRATUM, count="n_docs"
    )
    return metrics_with_plan.withColumn(
        "copies", F.col("copies") + is_sampled.cast("int")
    )
