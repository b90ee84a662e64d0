"""Quality checks and normalization diagnostics for background-corrected arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.functions.bitmaps import collect_bits, bitmap_word_index
from probeloom.functions.numeric import zero_small_values, is_finite_positive, is_finite
from probeloom.operators.groups import (
    compute_group_sizes,
    sizes_from_counts,
    estimate_task_count,
)
from probeloom.operators.joins import (
    broadcast_if_small,
    broadcast_numeric_table,
    materialize_lookup,
)
from probeloom.operators.normalization.ranks import (
    conform_corrected,
    count_values,
    compute_rank_ranges,
)
from probeloom.operators.ordering import expand_ranges
from probeloom.operators.quantiles import (
    QUARTILES,
    group_quantiles,
    center_by_group_median,
)
from probeloom.schema import infer_level
from probeloom.sources.scratch import materialize

_SIGNATURE_HASHES = 4
_SKETCH_BITS = 16

# Log2 differences below this threshold are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


def _count_layouts(rows: DataFrame, target: str, samples: DataFrame) -> DataFrame:
    """Return (sample_id, n_pairs, n_targets) for a materialized (sample, sample_id, n_rows) table.

    Nearly all rows are distinct, so map-side deduplication would only fill a hash table with a
    task's entire input. Rows are repartitioned first, into partitions of about the memory limit.
    Arrays too large for one task are still deduplicated before the shuffle, as they may consist of
    duplicates or be skewed to a single target.
    """
    sizes = sizes_from_counts(samples, ["sample_id"], "n_rows")
    n_partitions = estimate_task_count(
        rows.sparkSession, sizes.rows, sizes.memory_limit
    )

    def count_pairs_and_targets(df: DataFrame) -> DataFrame:
        pairs = df.distinct().groupBy("sample_id", target).count().groupBy("sample_id")
        return pairs.agg(
            F.sum("count").alias("n_pairs"), F.count(target).alias("n_targets")
        )

    def repartition_and_count(df: DataFrame) -> DataFrame:
        return count_pairs_and_targets(
            df.repartition(n_partitions, "sample_id", target)
        )

    sample_ids = broadcast_if_small(samples.select("sample", "sample_id"))
    keyed_rows = rows.join(sample_ids, "sample").select("sample_id", "probe", target)
    return sizes.route(
        keyed_rows, sizes.sort_limit, repartition_and_count, count_pairs_and_targets
    )


def validate_arrays(corrected: DataFrame) -> DataFrame:
    """Check each sample's row count against the mode and count values invalid for ranks or logs."""
    rows, target = conform_corrected(corrected)
    finite = is_finite("intensity_value")
    sample_stats = materialize(
        rows.groupBy("sample")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("intensity_value")).alias("n_null"),
            F.count_if(~finite).alias("n_not_finite"),
            F.count_if(finite & (F.col("intensity_value") <= 0)).alias(
                "n_not_positive"
            ),
        )
        .withColumn("sample_id", F.monotonically_increasing_id())
    )
    probe_counts = (
        rows.groupBy("sample", bitmap_word_index("probe"))
        .agg(collect_bits("probe").alias("probes"))
        .groupBy("sample")
        .agg(F.sum(F.bit_count("probes")).alias("n_probes"))
    )
    size_frequencies = sample_stats.groupBy("n_rows").count()
    modal_row_count = size_frequencies.agg(
        F.max_by("n_rows", F.struct("count", "n_rows"))
    ).scalar()
    error_columns = ("n_null", "n_not_finite", "n_not_positive")
    return (
        sample_stats.join(_count_layouts(rows, target, sample_stats), "sample_id")
        .join(probe_counts, "sample")
        .select(
            "sample",
            "n_rows",
            "n_probes",
            "n_targets",
            (F.col("n_rows") - F.col("n_pairs")).alias("n_repeats"),
            *error_columns,
            modal_row_count.alias("usual_rows"),
        )
        .withColumn(
            "ok",
            (F.col("n_rows") == F.col("usual_rows"))
            & (F.greatest(*error_columns) == 0),
        )
    )


def _find_samples_sharing_key(samples: DataFrame, key: str) -> DataFrame:
    """Return samples with a duplicate key, plus each group's first sample name and size."""
    groups = samples.groupBy(key).agg(
        F.min("sample").alias("first_sample"), F.count("*").alias("n_copies")
    )
    return samples.join(groups.filter("n_copies > 1"), key).drop(key)


def find_duplicate_arrays(corrected: DataFrame) -> DataFrame:
    """Samples with the same set of distinct rows as another sample.

    The smallest and largest row hashes of a sample ignore repeats and need no shuffle of rows.
    Only samples that agree on them have all their distinct rows folded into a 256-bit fingerprint.
    """
    rows, target = conform_corrected(corrected)
    hash_columns = ["probe", target, "intensity_value"]
    hashes = [
        F.xxhash64(F.lit(seed), *hash_columns) for seed in range(_SIGNATURE_HASHES)
    ]
    min_max_hashes = F.array(*map(F.min, hashes), *map(F.max, hashes))
    signatures = materialize(
        rows.groupBy("sample").agg(min_max_hashes.alias("signature"))
    )
    candidates = materialize_lookup(
        _find_samples_sharing_key(signatures, "signature").select("sample")
    )
    fingerprints = (
        rows.join(candidates, "sample", "left_semi")
        .select("sample", *hash_columns)
        .distinct()
        .groupBy("sample")
        .agg(F.array(F.count("*"), *map(F.bit_xor, hashes)).alias("fingerprint"))
    )
    return _find_samples_sharing_key(fingerprints, "fingerprint")


def measure_normalization_shift(corrected: DataFrame) -> DataFrame:
    """Measure how much normalization shifts each array's values, in log2 units."""
    sizes = compute_group_sizes(corrected, ["sample"])
    rank_ranges = materialize(compute_rank_ranges(count_values(corrected), sizes))
    ranked = expand_ranges(
        rank_ranges, "first_rank", "last_rank", "rank_no", sizes.rows
    )
    rank_means = ranked.groupBy("rank_no").agg(
        F.avg("intensity_value").alias("mean_intensity")
    )
    shifts = (
        ranked.join(broadcast_numeric_table(rank_means, sizes.largest), "rank_no")
        .filter(
            is_finite_positive("intensity_value") & is_finite_positive("mean_intensity")
        )
        .select(
            "sample",
            (F.log2("mean_intensity") - F.log2("intensity_value")).alias("shift"),
        )
    )
    mean_abs_shift = F.avg(F.abs("shift")).alias("mean_abs_shift")
    return (
        group_quantiles(
            shifts, ["sample"], "shift", QUARTILES, mean_abs_shift, sizes=sizes
        )
        .withColumns(
            {"median_shift": F.col("median"), "shift_iqr": F.col("q3") - F.col("q1")}
        )
        .select(
            "sample",
            "n_values",
            *zero_small_values("median_shift", "shift_iqr", "mean_abs_shift"),
        )
    )


def compare_with_median_array(corrected: DataFrame) -> DataFrame:
    """Compute MA plot statistics: M is a probe's log2 ratio to its median, A their mean log2."""
    log_intensities = materialize(
        corrected.filter(is_finite_positive("intensity_value"))
        .groupBy("sample", "probe")
        .agg(F.avg(F.log2("intensity_value")).alias("y"))
    )
    ma_points = center_by_group_median(log_intensities, "probe", "y", "m").select(
        "sample", "m", (F.col("y") - F.col("m") / 2).alias("a")
    )
    slope = F.when(
        F.max("a") - F.min("a") > _ROUNDING_TOLERANCE, F.regr_slope("m", "a")
    ).alias("slope")
    sizes = compute_group_sizes(log_intensities, ["sample"])
    return (
        group_quantiles(ma_points, ["sample"], "m", QUARTILES, slope, sizes=sizes)
        .withColumns({"m_median": F.col("median"), "m_iqr": F.col("q3") - F.col("q1")})
        .withColumnRenamed("n_values", "n_probes")
        .select("sample", "n_probes", *zero_small_values("m_median", "m_iqr", "slope"))
    )


def estimate_size(table: DataFrame) -> DataFrame:
    """Return one row for sizing a run: level, exact row count and approximate distinct counts."""
    target = infer_level(table).column

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    return table.agg(
        F.lit(target).alias("level"),
        F.count("*").alias("n_rows"),
        estimate_distinct("sample").alias("n_samples"),
        estimate_distinct("probe").alias("n_probes"),
        estimate_distinct(target).alias("n_targets"),
        estimate_distinct(target, "sample").alias("n_expression_rows"),
    )
