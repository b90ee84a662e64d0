"""Store token ids as Parquet list columns, laid out for predicate pushdown and column pruning.

Files, row groups and pages are all sorted by `doc_id`. A filter on it skips row groups using their
statistics and pages using the page index, and reading only metadata does not load the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeloom.llm.corpus import select_id_and_text
from probeloom.llm.splitters import plan_partitioning
from probeloom.llm.tokenizing import Encoder
from probeloom.llm.words import list_array, text_chunks
from probeloom.operators.joins import broadcast_if_small
from probeloom.operators.ordering import with_running_sums
from probeloom.sources.tables import require_absent

_RECORD_SCHEMA = (
    "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
)
_ENCODE_CHUNK_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout for token ids. Smaller pages and row groups make selective reads cheaper.

    Dictionary encoding bit-packs each id based on the row group's cardinality. Delta encoding
    needs no dictionary, which suits very large vocabularies. Each file holds the ids for about
    `part_bytes` of text (default: the input partition size).
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 256
    part_bytes: int | None = None

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Tokenize each full text, append `end_id`, write to a new path and return `read_token_files`.

    The tokenizer file is read on the driver and broadcast to the executors.

    A null or empty text produces only `end_id`. Every row is written: duplicate document ids are
    adjacent and ordered by text hash, and null ids sort first. Other columns are ignored, and an
    empty input produces files with no rows.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    require_absent(spark, path)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so the encoder and its cache persist.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        tokens_written = 0
        for chunk in text_chunks(batches, _ENCODE_CHUNK_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "part": chunk["part"],
                    "start_in_part": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": list_array(offsets, ids),
                }
            )
            tokens_written += len(ids)

    keyed_docs = select_id_and_text(docs).withColumns(
        {
            "major": F.coalesce("doc_id", F.lit(-(2**63))),
            "minor": F.xxhash64("text"),
            "size": F.octet_length("text").cast("long") + 1,
        }
    )
    (
        plan_partitioning(keyed_docs, 1, layout.part_bytes)
        .distribute(keyed_docs)
        .sortWithinPartitions("doc_id", "minor")
        .select("doc_id", "part", "text")
        .mapInArrow(encode_partition, _RECORD_SCHEMA)
        .write.options(**options)
        .parquet(f"{path}/records")
    )

    parts = (
        _read_records(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    running_totals = with_running_sums(
        parts, [], ["part"], {"so_far": F.col("n_tokens")}
    )
    running_totals.selectExpr("part", "so_far - n_tokens AS part_start").write.parquet(
        f"{path}/parts"
    )
    return read_token_files(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids), where `start` is the document's global token offset."""
    parts = broadcast_if_small(spark.read.parquet(f"{path}/parts"))
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    return (
        _read_records(spark, path)
        .join(parts, "part")
        .select("doc_id", start, "n_tokens", "ids")
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_RECORD_SCHEMA).parquet(f"{path}/records")
