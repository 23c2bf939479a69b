"""A skew-tolerant `lag` for keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ids are row numbers, so ranges of 2**16 ids bound both the bucket size and the number of buckets.
_BUCKET_BITS = 16


def id_range_bucket(order_cols: Sequence[str], bits: int = _BUCKET_BITS) -> Column:
    """Assign range buckets of at most 2**`bits` rows. `order_cols` must end with a row number."""
    *leading_cols, row_number_col = order_cols
    return F.struct(*leading_cols, F.shiftright(row_number_col, bits))


def with_previous_value(
    df: DataFrame,
    value_col: str,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    output_col: str = "previous",
) -> DataFrame:
    """Add `output_col`: the previous `value_col` per key by `order_cols`, or null for the first row.

    `order_cols` must be unique within a key, and `bucket` must split that order into contiguous
    ranges. The lag is first computed within each bucket; only the first and last row of each bucket
    then enter a window that spans all of the key's buckets.
    """
    value_struct = F.struct(value_col)
    bucket_window = Window.partitionBy(*key_cols, "_stretch").orderBy(*order_cols)
    lagged_df = df.withColumn("_stretch", bucket).withColumns(
        {
            "_before": F.lag(value_struct).over(bucket_window),
            "_after": F.lead(F.lit(True)).over(bucket_window),
        }
    )
    is_interior = F.isnotnull("_before") & F.isnotnull("_after")
    boundary_window = Window.partitionBy(
        *key_cols, F.when(is_interior, F.col("_stretch"))
    ).orderBy(*order_cols)
    previous_value = F.coalesce("_before", F.lag(value_struct).over(boundary_window))[
        value_col
    ]
    return lagged_df.withColumn(output_col, previous_value).drop(
        "_stretch", "_before", "_after"
    )
