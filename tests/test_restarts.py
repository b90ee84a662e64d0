"""Restart tests: completed outputs are preserved and incomplete outputs are recomputed."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from probeloom import Chip
from probeloom.plans.annotation import annotation_job
from probeloom.plans.correction import (
    corrected_parquet_job,
    correction_job,
    read_corrected_text,
)
from probeloom.plans.workflows import scans_to_expression
from probeloom.queries.sql import statement
from probeloom.settings import OUTPUTS_PER_STEP
from probeloom.sources.outputs import OutputFolder
from probeloom.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from probeloom.sources.tab_text import write_tab_text
from probeloom.sources.tables import StaleStageError
from tests.support import (
    assert_same_rows,
    snapshot_file_metadata,
    override_spark_conf,
    query_as_arrow,
)


@pytest.fixture(scope="module")
def annotation(spark, small_dir, tmp_path_factory):
    annotation_dir = str(tmp_path_factory.mktemp("annotation"))
    annotation_job(Chip.load(spark, small_dir), annotation_dir)
    return annotation_dir


def test_correction_recomputes_only_partially_written_array(
    spark, small_dir, annotation, tmp_path
):
    job_args = (
        f"{small_dir}/raw_intensities.parquet",
        str(tmp_path),
        annotation,
        "ps",
        "gzip",
    )
    correction_job(spark, *job_args)
    partial_output, *complete_outputs = sorted(tmp_path.glob("output_name=*"))
    (partial_output / "_SUCCESS").unlink()
    next(partial_output.glob("part-*")).write_bytes(b"\x1f\x8b")
    before = [snapshot_file_metadata(output) for output in complete_outputs]

    actions = correction_job(spark, *job_args).filter("action = 'corrected'").collect()
    assert [f"output_name={row.output_name}" for row in actions] == [
        partial_output.name
    ]
    assert [snapshot_file_metadata(output) for output in complete_outputs] == before
    assert_same_rows(
        read_corrected_text(spark, str(tmp_path), "ps").drop("output_name"),
        query_as_arrow(small_dir, statement("background_correct_probeset")),
    )
    with pytest.raises(StaleStageError, match="second scan"):
        correction_job(spark, *job_args, keep_rescans=False)


def test_restart_skips_steps_completed_before_failure(
    spark, small_dir, annotation, tmp_path, monkeypatch
):
    def fail_after_first_write(*args):
        if list(tmp_path.glob("output_name=*")):
            raise RuntimeError("stopped")
        write_tab_text(*args)

    job_args = (f"{small_dir}/raw_intensities.parquet", str(tmp_path), annotation, "tc")
    with override_spark_conf(spark, {OUTPUTS_PER_STEP.key: 2}):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(
                "probeloom.plans.correction.write_tab_text", fail_after_first_write
            )
            correction_job(spark, *job_args)
        assert (
            correction_job(spark, *job_args).filter("action = 'skipped'").count() == 2
        )
    assert_same_rows(
        read_corrected_text(spark, str(tmp_path), "tc").drop("output_name"),
        query_as_arrow(small_dir, statement("background_correct_transcript")),
    )


def test_corrected_parquet_job_writes_one_table_and_is_idempotent(
    spark, small_dir, annotation, tmp_path
):
    scans_path = f"{small_dir}/raw_intensities.parquet"
    job_args = (scans_path, f"{tmp_path}/text", f"{tmp_path}/parquet", annotation, "tc")
    report = corrected_parquet_job(spark, *job_args).toArrow()
    corrected_df = spark.read.parquet(f"{tmp_path}/parquet")
    assert corrected_df.columns[:4] == [
        "sample",
        "probe",
        "transcript_cluster",
        "intensity_value",
    ]
    assert corrected_df.count() == sum(report["n_rows"].to_pylist())
    before = snapshot_file_metadata(tmp_path)
    assert_same_rows(corrected_parquet_job(spark, *job_args), report)
    assert snapshot_file_metadata(tmp_path) == before


def test_workflow_reruns_only_incomplete_stage(spark, small_dir, tmp_path):
    scans_path = f"{small_dir}/raw_intensities.parquet"
    chip = Chip.load(spark, small_dir)
    job_args = (scans_path, chip, "tc", str(tmp_path))
    expected = scans_to_expression(spark, *job_args).toArrow()
    (tmp_path / "expression.parquet" / "_SUCCESS").unlink()
    stages = ["transcript_annotation", "background_corrected", "quantile_normalized"]
    before = [snapshot_file_metadata(tmp_path / f"{stage}.parquet") for stage in stages]

    assert_same_rows(scans_to_expression(spark, *job_args), expected)
    assert all(before) and before == [
        snapshot_file_metadata(tmp_path / f"{s}.parquet") for s in stages
    ]
    assert list(tmp_path.glob("_unfinished/*/expression.parquet/part-*"))
    with pytest.raises(StaleStageError, match="PROBESET"):
        scans_to_expression(spark, scans_path, chip, "ps", str(tmp_path))


def test_failed_write_commits_no_output(spark, tmp_path):
    output_folder = OutputFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError), output_folder.staging() as staging_dir:
        (staging_dir / "output_name=a" / "part").write_bytes(b"half")
        raise RuntimeError("stopped")
    assert output_folder.finished() == [] and not list(tmp_path.iterdir())


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        part_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert part_file.exists() and part_file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not part_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
