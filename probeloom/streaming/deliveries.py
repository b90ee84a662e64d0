"""Deduplicate a stream of readings, regardless of how late the duplicates arrive."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_BLOCK_BITS = 16
_PROBES_PER_BLOCK = 1 << _BLOCK_BITS
_STATE_KEYS = ["cel_path", "_block"]
_STATE_SCHEMA = "seen binary"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(readings_df: DataFrame) -> DataFrame:
    """Keep the first row of the stream for each (cel_path, probe). Only `intensity` may be null.

    Duplicates can arrive at any time, so the state cannot be expired with a watermark. To keep it
    small, it is a bitmap with one bit per probe rather than one entry per reading. It is keyed by
    array and probe block, which spreads very large arrays over many tasks. Before the shuffle,
    exact duplicates are dropped and each block's readings are packed into lists.

    Since the state only grows, the session is set to use RocksDB if no state store is configured.
    """
    conf = readings_df.sparkSession.conf
    conf.set(_STATE_STORE_SETTING, conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER))
    # pandas does not distinguish null from NaN, so track nulls in a separate column.
    keyed_df = readings_df.withColumns(
        {
            "_block": F.shiftright("probe", _BLOCK_BITS),
            "_is_null": F.isnull("intensity"),
        }
    )
    value_dtypes = {
        name: dtype for name, dtype in keyed_df.dtypes if name not in _STATE_KEYS
    }
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in value_dtypes.items()
    )
    packed_schema = f"cel_path string, _block bigint, {array_fields}"
    intensity = F.when(~F.col("_is_null"), F.coalesce("intensity", F.lit(float("nan"))))
    return (
        keyed_df.mapInArrow(_pack_readings, packed_schema)
        .groupBy(*_STATE_KEYS)
        .applyInPandasWithState(
            _emit_unseen_readings,
            packed_schema,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select("cel_path", F.inline(F.arrays_zip(*value_dtypes)))
        .withColumn("intensity", intensity)
        .select(readings_df.columns)
    )


def _pack_readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        value_cols = [name for name in batch.column_names if name not in _STATE_KEYS]
        packed = distinct.group_by(_STATE_KEYS, use_threads=False).aggregate(
            [(c, "list") for c in value_cols]
        )
        yield from packed.rename_columns([*_STATE_KEYS, *value_cols]).to_batches()


def _emit_unseen_readings(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = state.get[0] if state.exists else bytes(_PROBES_PER_BLOCK // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
    for pdf in chunks:
        columns = {
            name: np.concatenate(pdf[name].tolist())
            for name in pdf.columns.drop(_STATE_KEYS)
        }
        offsets, first_indices = np.unique(
            columns["probe"] % _PROBES_PER_BLOCK, return_index=True
        )
        new_indices = first_indices[~seen[offsets]]
        seen[offsets] = True
        yield pd.DataFrame(
            [
                dict(zip(_STATE_KEYS, key))
                | {name: columns[name][new_indices] for name in columns}
            ]
        )
    state.update((np.packbits(seen).tobytes(),))
