import pytest

import corpus_pipeline
from probeloom.llm.corpus import CORPUS_SCHEMAS
from probeloom.llm.token_files import read_token_files
from probeloom.sources.storage import Location
from probeloom.sources.tables import StaleStageError, create_local_table, table_path


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    input_dir = f"{tmp_path}/tables"
    output_dir = f"{tmp_path}/out"
    filter_calls = []

    def append_rows(name, *rows):
        df = create_local_table(spark, CORPUS_SCHEMAS[name], rows)
        df.write.parquet(table_path(input_dir, name), mode="append")

    def keep_odd_ids(spark, docs, sf_dir):
        filter_calls.append(sf_dir)
        return docs.filter("doc_id % 2 = 1")

    def fail_mid_write(spark, docs, sf_dir, path):
        # Simulate a truncated file left by an interrupted write.
        Location(spark, f"{path}/records/part-0.parquet").write_bytes(b"PAR1")
        raise InterruptedError

    append_rows("documents", *((n, "some words", "en", "a", 10) for n in range(1, 5)))
    append_rows("labels")
    append_rows("benchmark")
    stages = [("odd", keep_odd_ids), ("token_output", fail_mid_write)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, input_dir, output_dir)

    stages[-1] = ("token_output", corpus_pipeline.write_tokens)
    monkeypatch.setattr(corpus_pipeline, "start_session", lambda name: spark)
    corpus_pipeline.main(["-i", input_dir, "-o", output_dir])
    token_records = read_token_files(spark, f"{output_dir}/tokens").select(
        "doc_id", "start"
    )
    assert sorted(token_records.collect()) == [(1, 0), (3, 3)]

    stages[-1] = ("token_output", fail_mid_write)
    assert corpus_pipeline.run(spark, input_dir, output_dir).count() == 2
    assert filter_calls == [input_dir]

    append_rows("benchmark", (1, "a new item"))
    with pytest.raises(StaleStageError):
        corpus_pipeline.run(spark, input_dir, output_dir)
