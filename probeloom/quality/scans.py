"""Quality checks for raw, uncorrected scans. Duplicate readings are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probeloom.functions.bitmaps import collect_bits, bitmap_word_index
from probeloom.functions.numeric import (
    zero_small_values,
    is_finite_positive,
    is_finite,
    is_saturated,
    is_null_or_non_finite,
    log2_or_null,
)
from probeloom.operators.annotation import (
    Chip,
    get_perfect_match_probes,
    get_probes_by_set_type,
)
from probeloom.operators.groups import compute_group_sizes
from probeloom.operators.joins import materialize_lookup
from probeloom.operators.ordering import with_running_sums
from probeloom.operators.quantiles import (
    QUARTILES,
    group_medians,
    group_quantiles,
    center_by_group_median,
)
from probeloom.operators.scans import deduplicate_readings
from probeloom.sources.scratch import materialize


def check_completeness(raw: DataFrame, pmfeature: DataFrame) -> DataFrame:
    """Count each scan's missing, unreadable, saturated and duplicate cells.

    A probe is expected if it appears in the chip annotation and in at least one scan.
    """
    scan_bitmaps = materialize(
        raw.groupBy("cel_path", bitmap_word_index("probe")).agg(
            F.count("*").alias("n_rows"),
            collect_bits("probe").alias("cells"),
            collect_bits("probe", is_null_or_non_finite("intensity")).alias(
                "unreadable"
            ),
            collect_bits("probe", is_saturated("intensity")).alias("saturated"),
        )
    )
    chip_bitmap = pmfeature.groupBy(bitmap_word_index("fid")).agg(
        collect_bits("fid").alias("listed")
    )

    def count_annotated(bitmap_column: str) -> Column:
        return F.sum(
            F.bit_count(F.col(bitmap_column).bitwiseAND(F.coalesce("listed", F.lit(0))))
        )

    observed_bitmap = scan_bitmaps.groupBy("word").agg(F.bit_or("cells").alias("cells"))
    n_expected = (
        observed_bitmap.join(chip_bitmap, "word", "left")
        .agg(count_annotated("cells"))
        .scalar()
    )
    n_cells = F.sum(F.bit_count("cells"))
    return (
        scan_bitmaps.join(chip_bitmap, "word", "left")
        .groupBy("cel_path")
        .agg(
            n_cells.alias("n_cells"),
            (F.sum("n_rows") - n_cells).alias("n_repeats"),
            (n_cells - count_annotated("cells")).alias("n_unannotated"),
            (n_expected - count_annotated("cells")).alias("n_missing"),
            count_annotated("unreadable").alias("n_unreadable"),
            count_annotated("saturated").alias("n_saturated"),
        )
    )


def intensity_box_plots(raw: DataFrame) -> DataFrame:
    """Return quartiles, min, max, mean and standard deviation of each scan's log2 intensities."""
    sizes = compute_group_sizes(raw, ["cel_path"])
    log_intensities = deduplicate_readings(raw, sizes).select(
        "cel_path", log2_or_null("intensity").alias("log")
    )
    stats = group_quantiles(
        log_intensities,
        ["cel_path"],
        "log",
        QUARTILES,
        F.min("log").alias("minimum"),
        F.max("log").alias("maximum"),
        F.avg("log").alias("mean"),
        F.stddev_samp("log").alias("deviation"),
        sizes=sizes,
    )
    stat_columns = ("minimum", "q1", "median", "q3", "maximum", "mean", "deviation")
    return stats.select("cel_path", "n_values", *zero_small_values(*stat_columns))


def intensity_histograms(
    raw: DataFrame, pmfeature: DataFrame, per_octave: int = 4
) -> DataFrame:
    """Bin each scan's perfect-match intensities; bin b starts at 2^(b / per_octave)."""
    # Rounding can put a logarithm just below a bin edge, so compare with the nearest edge directly.
    edge = F.rint(F.log2("intensity") * per_octave)
    bin_no = F.when(
        F.col("intensity") < F.pow(2, edge / per_octave), edge - 1
    ).otherwise(edge)
    probes = materialize_lookup(get_perfect_match_probes(pmfeature))
    bins = (
        deduplicate_readings(raw.filter(is_finite_positive("intensity")))
        .join(probes, "probe", "left_semi")
        .groupBy("cel_path", bin_no.cast("int").alias("bin_no"))
        .agg(F.count("*").alias("n_values"))
    )
    # Doubles span about 2,000 powers of two, which bounds the size of each window partition.
    total = F.sum("n_values").over(Window.partitionBy("cel_path"))
    return bins.withColumn("share", F.col("n_values") / total)


def spatial_deviations(
    raw: DataFrame, pmfeature: DataFrame, tile_size: int = 10
) -> DataFrame:
    """Return median log2 intensity per scan and tile, after median-centering by probe and scan."""
    tile_x, tile_y = (
        F.floor(F.col(axis) / tile_size).cast("int").alias(f"tile_{axis}")
        for axis in "xy"
    )
    tiles = materialize_lookup(
        pmfeature.select(F.col("fid").alias("probe"), tile_x, tile_y)
        .dropna()
        .distinct()
    )
    log_intensities = materialize(
        deduplicate_readings(raw.filter(is_finite_positive("intensity")))
        .join(tiles, "probe", "left_semi")
        .select("cel_path", "probe", F.log2("intensity").alias("value"))
    )
    probe_centered = center_by_group_median(log_intensities, "probe", "value", "value")
    deviations = center_by_group_median(
        probe_centered, "cel_path", "value", "value"
    ).join(tiles, "probe")
    keys = ["cel_path", "tile_x", "tile_y"]
    tile_sizes = compute_group_sizes(log_intensities.join(tiles, "probe"), keys)
    medians = group_medians(deviations, keys, "value", tile_sizes)
    return medians.withColumnRenamed("median", "median_deviation").select(
        *keys,
        F.col("n_values").alias("n_probes"),
        *zero_small_values("median_deviation"),
    )


def detection_calls(
    raw: DataFrame, chip: Chip, significance: float = 0.05
) -> DataFrame:
    """Test each probeset's probes for detection above their scan's background controls.

    A reading's p-value is (1 + k) / (1 + n), where k of the scan's n controls have equal or higher
    intensity. Readings and controls are sorted together by descending intensity, so k is a running
    count.
    """
    controls = get_probes_by_set_type(chip, "background").select("probe").distinct()
    main_probes = get_probes_by_set_type(chip, "main").dropna().distinct()
    probe_lookup = materialize_lookup(
        main_probes.unionByName(controls, allowMissingColumns=True)
    )
    finite = raw.filter(is_finite("intensity"))
    sizes = compute_group_sizes(
        finite.join(probe_lookup, "probe", "left"), ["cel_path"]
    )
    rows = deduplicate_readings(finite, sizes).join(probe_lookup, "probe").drop("probe")
    is_control = F.isnull("probeset")
    control_counts = (
        finite.join(probe_lookup.filter(is_control), "probe")
        .groupBy("cel_path")
        .agg(F.count_distinct("probe").alias("n_controls"))
    )
    order = [F.desc("intensity"), ~is_control]
    keys = ["cel_path", "probeset"]
    p_values = (
        with_running_sums(
            rows, ["cel_path"], order, {"brighter": is_control.cast("int")}, sizes
        )
        .filter(~is_control)
        .join(sizes.broadcast(control_counts), "cel_path", "left")
        .fillna(0, "n_controls")
        .select(*keys, ((1 + F.col("brighter")) / (1 + F.col("n_controls"))).alias("p"))
    )
    n_detected = F.count_if(F.col("p") <= significance).alias("n_detected")
    probeset_sizes = (
        sizes
        if sizes.fit_in_memory
        else compute_group_sizes(rows.filter(~is_control), keys)
    )
    calls = group_quantiles(
        p_values, keys, "p", {"median_p": 0.5}, n_detected, sizes=probeset_sizes
    )
    return calls.select(
        *keys, F.col("n_values").alias("n_probes"), "n_detected", "median_p"
    )
