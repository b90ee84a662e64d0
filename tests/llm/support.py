"""Helpers for small test corpora. All texts, insults and credentials in these tests are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.sources.tables import create_local_table

SYLLABLES = "ka lo mi ne su ta ri vo pe du ße çé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size count key listed row rank salt digest content id label score kept copies part shard "
    "slot major minor document target weight priority sequence spans doc_key start host path"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


LONG_TEXT = generate_text(99, 150_000)

# (doc_id, text, source) with nulls in every column, ties, duplicates and very long texts.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\v\f\r", "a"),
    (4, "one", "b"),
    (5, "ONE", "b"),
    (6, "Ünï\u00a0cödé 😀 中文\u2003 \x00 it's  <|endoftext|> x", "é"),
    (7, generate_text(1, 40), "a"),
    (7, generate_text(1, 40), "a"),
    (8, generate_text(1, 40), None),
    (None, generate_text(2, 30), "a"),
    (None, generate_text(3, 30), "b"),
    (-(2**63), generate_text(4, 30), "a"),
    (2**63 - 1, LONG_TEXT, "b"),
    (9, "x" * 20_000, "a"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns to expose name collisions."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    docs = create_local_table(
        spark, "doc_id bigint, text string, source string", padded_rows
    )
    return docs.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples ordered by `sort_rows`."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
