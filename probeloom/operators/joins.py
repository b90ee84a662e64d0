"""Join helpers that broadcast tables within a size limit and fall back to shuffle joins.

Shuffle joins rely on adaptive query execution to handle skew; `groups.join_lookup` handles hot keys
explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from probeloom.settings import MAX_BROADCAST_BYTES
from probeloom.sources.scratch import materialize

_FIELD_BYTES = 8

# Building and holding a broadcast table takes several times its size in heap, and a query plan may
# contain several broadcasts.
_HEAP_BYTES_PER_BROADCAST_BYTE = 100


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size in Spark's row format, for numbers, strings, numeric arrays and structs."""

    def build_size_expr(path: str, data_type: DataType) -> str:
        if isinstance(data_type, StringType):
            return f"{_FIELD_BYTES} + coalesce(octet_length({path}), 0)"
        if isinstance(data_type, ArrayType):
            return f"{_FIELD_BYTES}L * (2 + coalesce(array_size({path}), 0))"
        if isinstance(data_type, StructType):
            return " + ".join(
                build_size_expr(f"{path}.`{f.name}`", f.dataType) for f in data_type
            )
        return str(_FIELD_BYTES)

    size_exprs = (
        build_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return F.expr(" + ".join([f"{_FIELD_BYTES}L", *size_exprs]))


def estimate_table_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes allowed by the setting and the driver heap."""
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(
        MAX_BROADCAST_BYTES.get(spark), heap_bytes // _HEAP_BYTES_PER_BROADCAST_BYTE
    )


def broadcast_within_limit(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if `n_bytes` is within the limit; otherwise keep the shuffle join."""
    return F.broadcast(df) if n_bytes <= get_broadcast_limit(df.sparkSession) else df


def broadcast_numeric_table(df: DataFrame, n_rows: int) -> DataFrame:
    """Apply `broadcast_within_limit` to a table of numeric columns with at most `n_rows` rows."""
    return broadcast_within_limit(df, n_rows * _FIELD_BYTES * (len(df.columns) + 1))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. This scans it, so it should be cheap to read."""
    return broadcast_within_limit(df, estimate_table_bytes(df))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, so that its size is known before any shuffle."""
    return broadcast_if_small(materialize(df))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the key columns using null-safe equality, so that null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
