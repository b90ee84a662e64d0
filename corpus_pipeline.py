"""Build token files from a raw corpus: filter toxicity, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables.
Every stage except the last returns rows from its input with the schema unchanged. For the handling
of nulls, duplicate rows and empty tables, see the operator that each stage calls.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from probeloom.llm.corpus import load_corpus_table
from probeloom.llm.decontamination import drop_leaks
from probeloom.llm.mixing import mix_sources, assign_cyclic_weights
from probeloom.llm.near_dedup import drop_near_duplicates
from probeloom.llm.queries import (
    MIX,
    SOURCE_WEIGHTS,
    token_checksums,
    load_training_labels,
)
from probeloom.llm.toxicity.model import drop_toxic, train_toxicity_model
from probeloom.session import start_session
from probeloom.sources.scratch import scratch_path
from probeloom.sources.storage import Location
from probeloom.sources.tables import run_stage, table_path, write_table

INPUT_TABLES = ("documents", "labels", "benchmark")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and drop those classified as toxic."""
    return drop_toxic(
        docs, train_toxicity_model(docs, load_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of near-duplicates (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Repeated documents keep their original ID."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token files and return a manifest of each document's location and checksum."""
    return token_checksums(docs, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, each reading the previous stage's output.

    Writes one table per stage under `output`, plus the token files in `tokens`. If `output` is not
    set, uses a scratch directory that lasts until the application exits. Resuming an interrupted
    run reuses its completed stages, and fails if an input table has changed since.
    """
    input_fingerprints = _fingerprint_inputs(spark, sf_dir) if output else {}
    output_dir = Location(spark, output or scratch_path(spark, "corpus"))

    def materialize_stage(name: str, stage: Stage, docs: DataFrame) -> DataFrame:
        def write(path: str) -> None:
            write_table(stage(spark, docs, sf_dir), path)

        return run_stage(spark, (output_dir / name).path, write, input_fingerprints)

    docs = load_corpus_table(spark, sf_dir, "documents")
    *selection_stages, (final_stage_name, encode) = STAGES
    for name, stage in selection_stages:
        docs = materialize_stage(name, stage, docs)
    return materialize_stage(
        final_stage_name,
        partial(_rewrite_token_files, encode, output_dir / "tokens"),
        docs,
    )


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    return {
        name: Location(spark, table_path(sf_dir, name)).describe()
        for name in INPUT_TABLES
    }


def _rewrite_token_files(
    encode: Callable,
    tokens: Location,
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
) -> DataFrame:
    """Replace any existing token files, since files without a manifest may be partially written."""
    if tokens.exists():
        tokens.set_aside()
    return encode(spark, docs, sf_dir, tokens.path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "-i", "--input", required=True, help=f"folder of {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument(
        "-o", "--output", required=True, help="a new folder, or one to resume"
    )
    args = parser.parse_args(argv)
    run(start_session("corpus pipeline"), args.input, args.output)


if __name__ == "__main__":
    main()
