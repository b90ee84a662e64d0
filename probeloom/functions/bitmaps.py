"""Bitmap aggregation for distinct probe counts, shuffling one row per 64 probe ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(probe_col: str) -> Column:
    """Return the bitmap word index, a grouping key shared by 64 consecutive probe ids."""
    return F.shiftright(probe_col, 6).alias("word")


def collect_bits(probe_col: str, condition: Column | None = None) -> Column:
    """Aggregate one word's probe ids into a bitmask, optionally filtered by `condition`."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(probe_col, F.lit(64)).cast("int")
    )
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(0))
