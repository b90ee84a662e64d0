"""Joins between measurements and the sample sheet."""

from pyspark.sql import DataFrame

from probeloom.operators.joins import broadcast_if_small


def with_sample_metadata(
    df: DataFrame, sample_sheet: DataFrame, *metadata_cols: str
) -> DataFrame:
    """Left join metadata columns from the sample sheet. Unmatched samples get nulls."""
    return df.join(
        broadcast_if_small(sample_sheet.select("sample", *metadata_cols)),
        "sample",
        "left",
    )


def split_by_reference(
    df: DataFrame, sample_sheet: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into `is_reference` samples and all others, including those not in the sheet."""
    reference_samples = broadcast_if_small(
        sample_sheet.filter("is_reference").select("sample")
    )
    return df.join(reference_samples, "sample", "left_semi"), df.join(
        reference_samples, "sample", "left_anti"
    )
