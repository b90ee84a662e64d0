from collections import Counter

import corpus_pipeline
from probeloom.llm.corpus import CORPUS_SCHEMAS
from probeloom.sources.tables import create_local_table, write_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    collect_sorted_rows,
)


def write_tables(spark, output_dir, **tables):
    for name, rows in tables.items():
        create_local_table(spark, CORPUS_SCHEMAS[name], rows).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(50, 30)
    clean_rows = [
        (100 + n, generate_text(100 + n, 120), "abc"[n % 3]) for n in range(90)
    ]
    # Synthetic toxic text.
    toxic_rows = [
        (200 + n, f"{generate_text(200 + n, 60)} stupid idiot scum", "a")
        for n in range(12)
    ]
    injected_rows = [
        (300, apply_random_edits(clean_rows[0][1], 0, 1), "a"),
        (301, f"{generate_text(301, 50)} {benchmark_text}", "b"),
    ]
    labels = [
        (row[0], 1, int(row in toxic_rows)) for row in (clean_rows + toxic_rows)[::2]
    ]
    write_tables(spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text)])

    docs = documents(spark, [*EDGE_CASE_ROWS, *clean_rows, *toxic_rows, *injected_rows])
    columns = docs.columns
    id_counts = [Counter(collect_sorted_rows(docs, "doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = write_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        id_counts.append(Counter(collect_sorted_rows(docs, "doc_id")))

    dropped_ids = [
        sorted(doc_id for (doc_id,) in id_counts[n] - id_counts[n + 1])
        for n in range(3)
    ]
    assert dropped_ids == [list(range(200, 212)), [5, 7, 8, 300], [301]]
    assert (
        set(id_counts[4]) <= set(id_counts[3])
        and id_counts[4].total() > id_counts[3].total()
        and id_counts[5] == id_counts[4]
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
    assert (tmp_path / "out/tokens/records/_SUCCESS").exists()
