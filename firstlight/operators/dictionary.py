"""Lookups in manually maintained dictionaries of (`line_no`, `dict_key`, `dict_value`) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.operators.joins import join_many_to_one


def get_latest_entries(
    lines_df: DataFrame, *, keep_null_values: bool = False
) -> DataFrame:
    """Return the last value per key by `line_no`, skipping null values unless `keep_null_values`."""
    valid_df = lines_df.dropna(
        subset=["dict_key"] if keep_null_values else ["dict_key", "dict_value"]
    )
    return valid_df.groupBy("dict_key").agg(
        F.max_by("dict_value", "line_no").alias("dict_value")
    )


def look_up(
    df: DataFrame, entries_df: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Left-join the dictionary value for `key_col` as `output_col`, which is null if unmatched.

    Duplicate keys in `entries_df` produce one output row per entry.
    """
    lookup_df = entries_df.select(
        F.col("dict_key").alias(key_col), F.col("dict_value").alias(output_col)
    )
    return join_many_to_one(df, lookup_df, [key_col], "left")


def apply_corrections(
    df: DataFrame, entries_df: DataFrame, key_col: str, target_col: str
) -> DataFrame:
    """Overwrite `target_col` with the dictionary value for `key_col`, where one exists."""
    joined_df = look_up(df, entries_df, key_col, "_listed")
    return joined_df.withColumn(target_col, F.coalesce("_listed", target_col)).drop(
        "_listed"
    )
