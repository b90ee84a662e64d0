"""Hand-calculated results that catch logic errors shared by a query and its reference SQL."""

from datetime import datetime, timezone

import pytest

from probeloom.queries import all_queries
from probeloom.session import map_concurrently
from tests.awkward_tables import write_tables

EARLY, LATE = (datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 2))
SAMPLE_SCALE_FACTORS = {"a": 1.0, "b": 2.0, "c": 8.0}

TABLES = {
    # Probe 1 maps to cluster T via two probesets. Probeset 30 is not in featureset; 40 has no probes.
    "pmfeature": [
        (1, 10, 0, 0),
        (1, 10, 0, 0),
        (1, 20, 0, 0),
        (2, 20, 1, 0),
        (3, 30, 2, 0),
    ],
    "featureset": [(10, "P", "main"), (20, "Q", "main"), (40, None, "main")],
    "core_mps": [(10, "T"), (20, "T"), (30, "U")],
    "sample_sheet": [
        ("a", "s", "b1", "skin", "case", True, None),
        ("b", "s", "b1", "skin", "control", True, None),
        ("c", "s", "b2", "skin", None, False, None),
    ],
    "raw_intensities": [
        ("/x/a", 1, 4.0, None),
        ("/x/a", 1, 4.0, None),
        ("/x/a", 9, 64.0, None),
        ("/x/b", 2, None, None),
    ],
    "flat_lines": [
        ("a.csv", 1, '"Sample",probe,PROBESET,intensity_value\r'),
        ("a.csv", 2, "a,1,P,2"),
        ("b", 1, "probe\tprobeset\ttranscript_cluster"),
    ],
    "corrected_transcripts": [
        *[(sample, probe, "T", 1.0 * probe) for sample in "ab" for probe in (1, 2)],
        ("c", 1, "T", 4.0),
        ("c", 2, "T", 8.0),
        ("d", 1, "T", None),
    ],
    "corrected_probesets": [
        ("a", 1, "P", 2.0),
        ("a", 2, "P", 4.0),
        ("b", 1, "P", 8.0),
        ("b", 2, "P", 64.0),
    ],
    # On the log2 scale, the probe effects are 1, 3 and 7, and the array effects are 0, 1 and 3.
    "normalized_probes": [
        (sample, probe, probeset, "T", scale_factor * affinity)
        for sample, scale_factor in SAMPLE_SCALE_FACTORS.items()
        for probe, probeset, affinity in ((1, "P", 2), (2, "P", 8), (3, "Q", 128))
    ],
    "expression_archive": [
        ("T", "a", "100", EARLY),
        ("T", "a", "1", LATE),
        ("T", "b", " 3 ", LATE),
        ("T", "c", "8", LATE),
        ("U", "a", "5", EARLY),
        ("U", "a", "NA", LATE),
    ],
}

PROBESET = "probeset"
CLUSTER = "transcript_cluster"
EXPECTED = {
    "build_annotation_tables": [
        *[(PROBESET, 1, "P"), (PROBESET, 1, "Q"), (PROBESET, 2, "Q")],
        *[(CLUSTER, 1, "T"), (CLUSTER, 1, "T"), (CLUSTER, 2, "T")],
    ],
    "annotation_full_mapping": [
        (1, "P", "T"),
        (1, "Q", "T"),
        (2, "Q", "T"),
        (None, None, "U"),
    ],
    "annotate_scans": [
        *[("a", 1, PROBESET, "P", 4.0), ("a", 1, PROBESET, "Q", 4.0)],
        *[("a", 1, CLUSTER, "T", 4.0)] * 2,
        *[("b", 2, PROBESET, "Q", None), ("b", 2, CLUSTER, "T", None)],
    ],
    "annotation_integrity_audit": [
        (30, "unlisted", 1),
        *[(40, issue, 0) for issue in ("no_probes", "unnamed", "no_cluster")],
    ],
    "multi_mapped_probes": [(1, 2, 2, ["T"])],
    "scan_completeness": [("/x/a", 2, 1, 1, 1, 0, 0), ("/x/b", 1, 0, 0, 1, 1, 0)],
    "array_intensity_summary": [
        ("/x/a", 2, 2.0, 3.0, 4.0, 5.0, 6.0, 4.0, 8**0.5),
        ("/x/b", 0, *[None] * 7),
    ],
    "array_intensity_histogram": [("/x/a", 8, 1, 1.0)],
    "spatial_artifact_tiles": [("/x/a", 0, 0, 1, 0.0)],
    "detection_above_background": [("/x/a", "P", 1, 0, 1.0), ("/x/a", "Q", 1, 0, 1.0)],
    # On the log2 scale, the per-probe medians across arrays are 2 and 4.
    "array_deviation_from_median": [
        ("a", 2, -1.5, 0.5, -2 / 3),
        ("b", 2, 1.5, 0.5, 0.4),
    ],
    "infer_file_levels": [
        ("a.csv", "PROBESET", "", True, 2),
        ("b", "TRANSCRIPT_CLUSTER", "SAMPLE,INTENSITY_VALUE", False, 1),
    ],
    "validate_corrected_arrays": [
        *[(sample, 2, 2, 1, 0, 0, 0, 0, 2, True) for sample in "abc"],
        ("d", 1, 1, 1, 0, 1, 0, 0, 2, False),
    ],
    "duplicate_arrays": [("a", "a", 2), ("b", "a", 2)],
    # The two rank means are 2 and 4.
    "normalization_shift": [
        *[(s, 2, 1.0, 0.0, 1.0) for s in "ab"],
        ("c", 2, -1.0, 0.0, 1.0),
    ],
    # Excluding b, the rank means are 2.5 and 5. The null in d gets rank 1 as any other value would.
    "exclude_poor_arrays_and_rerun": [
        *[("T", sample, "kept", 1.821928095) for sample in "acd"],
        ("T", "b", "duplicate", None),
    ],
    "target_matrix_rows": [
        ("T", "a", 3, [1, 2, 3], [1.0, 3.0, 7.0]),
        ("T", "b", 3, [1, 2, 3], [2.0, 4.0, 8.0]),
        ("T", "c", 3, [1, 2, 3], [4.0, 6.0, 10.0]),
    ],
    "splicing_index": [
        *[("T", "P", "a", 3.0, 2.0, -1.0), ("T", "Q", "a", 3.0, 7.0, 4.0)],
        *[("T", "P", "b", 4.0, 3.0, -1.0), ("T", "Q", "b", 4.0, 8.0, 4.0)],
        *[("T", "P", "c", 6.0, 5.0, -1.0), ("T", "Q", "c", 6.0, 10.0, 4.0)],
    ],
    "frozen_summarize": [("T", "c", 3, 6.0)],
    "misaligned_target_samples": [],
    "array_residual_quality": [(sample, 3, 0.0, None) for sample in "abc"],
    "target_size_profile": [
        (CLUSTER, "T", 9, 3, 3, 3, 1.0, 1),
        (PROBESET, "P", 6, 3, 2, 2, 2 / 3, 1),
        (PROBESET, "Q", 3, 3, 1, 1, 1 / 3, 2),
    ],
    "expression_release_drift": [("a", LATE, EARLY, 1, 0, 1, 99.0, 99.0)],
    "remove_batch_offsets": [
        ("T", "a", "b1", 3.0),
        ("T", "b", "b1", 5.0),
        ("T", "c", "b2", 8.0),
    ],
    "top_variable_targets": [("skin", 1, "T", 3, 4.0, 13.0)],
    "relative_log_expression": [
        ("a", 1, -2.0, 0.0),
        ("b", 1, 0.0, 0.0),
        ("c", 1, 5.0, 0.0),
    ],
}


def round_if_float(value):
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, (tuple, list)):
        return [round_if_float(item) for item in value]
    return round(value, 9) + 0.0 if isinstance(value, float) else value


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    queries = all_queries()
    results = map_concurrently(
        spark, lambda name: queries[name](spark, data_dir).collect(), EXPECTED
    )
    return dict(zip(EXPECTED, results))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(found, name):
    assert sorted(round_if_float(found[name]), key=str) == sorted(
        round_if_float(EXPECTED[name]), key=str
    )
