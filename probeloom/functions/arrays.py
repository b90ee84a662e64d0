"""Column expressions for building arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_entries(index: Column, value: Column) -> Column:
    """Collect (index, value) structs sorted by index, which must be unique within each group."""
    entry = F.struct(index.cast("int").alias("index"), value.alias("value"))
    return F.sort_array(F.collect_list(entry))


def entries_to_dense_array(
    col_name: str, length: int, fill_value: float | None
) -> Column:
    """Convert collected entries to a dense array of `length`, filling gaps with `fill_value`."""
    entries = F.col(col_name)
    fill = F.lit(fill_value).cast("double")

    def left_pad_entry(entry: Column, position: Column) -> Column:
        previous_index = F.coalesce(F.get(entries, position - 1)["index"], F.lit(-1))
        padding = F.array_repeat(fill, entry["index"] - previous_index - 1)
        return F.concat(padding, F.array(entry["value"]))

    trailing_padding = F.array_repeat(
        fill, length - 1 - F.element_at(entries, -1)["index"]
    )
    return F.concat(F.flatten(F.transform(entries, left_pad_entry)), trailing_padding)


def evenly_spaced_fractions(first: int, last: int, denominator: int) -> Column:
    """Build the array literal first/denominator, ..., last/denominator in a single JVM call."""
    return F.expr(
        f"array({', '.join(f'{k / denominator!r}D' for k in range(first, last + 1))})"
    )
