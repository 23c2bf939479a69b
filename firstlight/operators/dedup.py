"""Deduplicate rows by key, using a total order so that the result is deterministic.

These use aggregates rather than window functions: partial aggregation reduces each key to one row
per task before the shuffle, even if that key accounts for a third of the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.operators.columns import pack_struct


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_cols`. Null keys are treated as equal."""
    first_row = F.min_by("_row", "_order").alias("_row")
    return aggregate_per_key(
        pack_rows(df, key_cols, order_cols), key_cols, first_row
    ).select(*key_cols, "_row.*")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order_cols`. Null keys are treated as equal."""
    last_row = F.max_by("_row", "_order").alias("_row")
    return aggregate_per_key(
        pack_rows(df, key_cols, order_cols), key_cols, last_row
    ).select(*key_cols, "_row.*")


def pack_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Select the key columns, an `_order` struct, and a `_row` struct of all non-key columns.

    Packing before the aggregation lets Spark copy a wide row as one block, not column by column.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    return df.select(
        *key_cols,
        pack_struct(order_cols).alias("_order"),
        pack_struct(value_cols).alias("_row")
    )


def aggregate_per_key(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply `groupBy(key_cols).agg(...)`, optimized for aggregates that return strings or structs.

    Spark uses sort-based aggregation for these. Leading with the key hash lets the sort resolve
    comparisons on its eight-byte prefix, which would tie for keys starting with the same OEM.
    """
    return (
        df.groupBy(F.xxhash64(*key_cols).alias("_lead"), *key_cols)
        .agg(*aggregates)
        .drop("_lead")
    )
