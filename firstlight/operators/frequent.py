"""Find the most frequent values (heavy hitters) of a column in one pass with bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 512


def find_frequent_values(
    df: DataFrame, value_col: Column, min_share: float, max_error: float
) -> DataFrame:
    """Return (`value`, `rows`, `share`) for each value in at least `min_share` of non-null rows.

    Counts are accurate to within `max_error` as a fraction of those rows, so no value with a share
    below `min_share - 2 * max_error` is returned. Only frequent-items sketches are shuffled.
    """
    threshold = min_share - max_error
    max_tracked = math.ceil(3 / max_error)
    max_results = math.ceil(1 / (threshold - max_error))
    sketches_df = (
        df.select(value_col.alias("value"))
        .dropna()
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.sum("total").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_values = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {max_results})")
    ).alias("value", "rows")
    return (
        merged_df.select("total", top_values)
        .select("value", "rows", (F.col("rows") / F.col("total")).alias("share"))
        .where(F.col("share") >= threshold)
    )
