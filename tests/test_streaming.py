"""Streaming tests with out-of-order rows across files, restarts and micro-batch replay."""

import pytest

from probeloom import Chip, build_annotation
from probeloom.operators.joins import materialize_lookup
from probeloom.plans.incremental import CurrentExpression
from probeloom.queries.sql import statement
from probeloom.schema import TABLE_SCHEMAS
from probeloom.streaming.expression import start_release_upserts
from probeloom.streaming.rank_means import RunningRankMeans
from probeloom.streaming.runner import read_stream
from probeloom.streaming.scans import AnnotatedScans, CorrectedScans, DailyScanMonitor
from tests.awkward_tables import make_edge_case_tables, write_rows
from tests.support import assert_same_rows, snapshot_file_metadata, query_as_arrow


class StreamingJobHarness:
    """Write a table's rows to a landing directory and run a streaming job to process them."""

    def __init__(self, spark, root, table_name):
        self.output = str(root / "output")
        self._root, self._table = root, table_name
        (root / "landing").mkdir()
        self._stream = read_stream(
            spark,
            str(root / "landing"),
            TABLE_SCHEMAS[table_name],
            maxFilesPerTrigger="1",
        )

    def deliver(self, name, rows, start_job):
        write_rows(self._root / "landing" / f"{name}.parquet", self._table, rows)
        queries = start_job(self._stream)
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()

    def deliver_with_a_crash(self, start_job):
        """Run three batches, simulating a crash between the second write and its checkpoint commit."""
        rows = make_edge_case_tables()[self._table]
        self.deliver("first", rows[0::3], start_job)
        self.deliver("second", rows[1::3], start_job)
        commit_files = [*self._root.glob("output/**/_checkpoint/commits/*1*")]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        self.deliver("third", rows[2::3], start_job)


def test_readings_are_annotated_exactly_once(spark, awkward_dir, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "raw_intensities")
    annotation_df = materialize_lookup(
        build_annotation(Chip.load(spark, awkward_dir), "ps")
    )
    job = AnnotatedScans(annotation_df, harness.output)
    harness.deliver_with_a_crash(job.start)
    assert_same_rows(
        job.read(), query_as_arrow(awkward_dir, statement("stream_annotate_scans"))
    )


def test_late_readings_are_aggregated_by_event_date(spark, awkward_dir, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "raw_intensities")
    job = DailyScanMonitor(spark, harness.output)
    harness.deliver_with_a_crash(job.start)
    assert_same_rows(
        job.read(), query_as_arrow(awkward_dir, statement("stream_daily_scan_monitor"))
    )


def test_late_readings_recompute_only_affected_array(spark, awkward_dir, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "raw_intensities")
    annotation_df = materialize_lookup(
        build_annotation(Chip.load(spark, awkward_dir), "tc")
    )
    job = CorrectedScans(annotation_df, harness.output)
    harness.deliver_with_a_crash(job.start)
    assert_same_rows(
        job.read(), query_as_arrow(awkward_dir, statement("stream_background_correct"))
    )

    revisions = sorted(tmp_path.glob("output/revision=*"))
    before = [snapshot_file_metadata(revision) for revision in revisions]
    harness.deliver("late", [("/one", 8, 70.0, None)], job.start)
    assert [snapshot_file_metadata(revision) for revision in revisions] == before
    rewritten_df = spark.read.parquet(
        str(max(tmp_path.glob("output/revision=*")) / "corrected")
    )
    assert {row.cel_path for row in rewritten_df.collect()} == {"/one"}


def test_late_rows_update_sample_ranks(spark, awkward_dir, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "corrected_probesets")
    job = RunningRankMeans(spark, harness.output)
    harness.deliver_with_a_crash(job.start)
    assert_same_rows(
        job.read(), query_as_arrow(awkward_dir, statement("stream_rank_means"))
    )


def test_reranking_large_value_preserves_precision_at_previous_rank(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "corrected_probesets")
    job = RunningRankMeans(spark, harness.output)
    harness.deliver("first", [("a", 1, "P", 1e30), ("b", 1, "P", 0.1)], job.start)
    harness.deliver("second", [("a", 2, "P", 0.3)], job.start)
    assert sorted(job.read().collect()) == [(1, 2, pytest.approx(0.2)), (2, 1, 1e30)]


def test_older_releases_never_replace_newer_ones(spark, awkward_dir, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "expression_archive")
    harness.deliver_with_a_crash(
        lambda stream_df: start_release_upserts(stream_df, harness.output)
    )
    expected = query_as_arrow(awkward_dir, statement("upsert_expression_releases"))
    assert_same_rows(CurrentExpression(spark, harness.output).read(), expected)
