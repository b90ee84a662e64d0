import pytest
from pyspark.sql import functions as F

from probeloom.cli import build_parser, main
from probeloom.queries.sql import statement
from probeloom.schema import HeaderError
from probeloom.sources.tables import StaleStageError, read_table
from tests.support import assert_same_rows, query_as_arrow


def test_individual_commands_match_full_pipeline(spark, medium_dir, tmp_path):
    raw_path = f"{medium_dir}/raw_intensities.parquet"
    commands = [
        f"annotation -i {medium_dir} -o {tmp_path}/annotation",
        f"correct -i {raw_path} -o {tmp_path}/text -p {tmp_path}/annotation -a ps -f gzip",
        f"convert -i {tmp_path}/text -o {tmp_path}/corrected",
        f"normalize -i {tmp_path}/corrected -o {tmp_path}/normalized",
        f"summarize -i {tmp_path}/normalized -o {tmp_path}/expression -ns 3 -rn 7",
        f"run -i {tmp_path}/corrected -o {tmp_path}/work",
    ]
    for command in commands:
        main(command.split())
    expected = query_as_arrow(medium_dir, statement("scans_to_expression_probeset"))
    assert_same_rows(read_table(spark, f"{tmp_path}/expression"), expected)
    assert_same_rows(read_table(spark, f"{tmp_path}/work/expression.parquet"), expected)
    assert len(list(tmp_path.glob("expression/part-*"))) == 3


def test_mixed_levels_require_explicit_level_and_restart_rejects_changed_args(
    spark, tmp_path
):
    (tmp_path / "text").mkdir()
    for name, level_column in (("a", "transcript_cluster"), ("b", "PROBESET")):
        content = f"sample\tprobe\t{level_column}\tintensity_value\n{name}\t1\tX\t{ord(name) - 95}\n"
        (tmp_path / "text" / name).write_text(content)
    main(f"convert -i {tmp_path}/text -o {tmp_path}/both".split())
    with pytest.raises(HeaderError, match="name the level"):
        main(f"normalize -i {tmp_path}/both -o {tmp_path}/pooled".split())

    main(f"run -i {tmp_path}/both -o {tmp_path}/work -a tc".split())
    assert read_table(spark, f"{tmp_path}/work/expression.parquet").collect() == [
        ("X", "a", 1.0)
    ]
    for changed_args in ("both -a ps", "both/output_name=a.parquet -a tc"):
        with pytest.raises(StaleStageError):
            main(f"run -o {tmp_path}/work -i {tmp_path}/{changed_args}".split())


def test_frozen_model_processes_each_array_independently(spark, small_dir, tmp_path):
    cohort_path = f"{small_dir}/corrected_probesets.parquet"
    sample_filter = F.col("sample") == read_table(spark, cohort_path).first()["sample"]
    read_table(spark, cohort_path).filter(sample_filter).write.parquet(
        f"{tmp_path}/one"
    )
    main(f"freeze -i {cohort_path} -o {tmp_path}/model".split())
    main(f"apply -i {cohort_path} -m {tmp_path}/model -o {tmp_path}/together".split())
    main(f"apply -i {tmp_path}/one -m {tmp_path}/model -o {tmp_path}/alone".split())
    single_sample_df = read_table(spark, f"{tmp_path}/alone")
    assert not single_sample_df.isEmpty()
    assert_same_rows(
        single_sample_df,
        read_table(spark, f"{tmp_path}/together").filter(sample_filter),
    )


def test_query_command_writes_builtin_query_result(spark, small_dir, tmp_path):
    main(f"query infer_file_levels -i {small_dir} -o {tmp_path}/levels".split())
    expected = query_as_arrow(small_dir, statement("infer_file_levels"))
    assert_same_rows(read_table(spark, f"{tmp_path}/levels"), expected)


def test_default_output_paths():
    parse_args = build_parser().parse_args
    assert parse_args(["normalize", "-i", "x"]).output == "quantile_normalized.parquet"
    assert parse_args(["summarize", "-i", "x"]).output == "expression.parquet"


def test_unknown_level_exits_before_spark_starts():
    with pytest.raises(SystemExit):
        main("correct -i x -o y -p z -a gene".split())
