"""Totals and ranks for groups of any size, avoiding windows that put a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlight.operators.joins import join_groups
from firstlight.storage.scratch import cut_lineage


def with_total(
    frame: DataFrame, measure: str, within: Sequence[str], name: str
) -> DataFrame:
    """Add the sum of `measure` over each row's group as the column `name`."""
    totals_df = frame.groupBy(*within).agg(F.sum(measure).alias(name))
    return join_groups(frame, totals_df, within)


def with_share(
    frame: DataFrame, measure: str, within: Sequence[str], name: str = "share"
) -> DataFrame:
    """Add each row's fraction of its group's total `measure` as the column `name`."""
    with_total_df = with_total(frame, measure, within, name)
    return with_total_df.withColumn(name, F.try_divide(measure, name))


def with_rank(
    frame: DataFrame, count_col: str, within: Sequence[str], name: str
) -> DataFrame:
    """Rank each group's rows by `count_col`, descending. Ties share a rank and leave gaps.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) + 1
    distinct values, so the window stays small regardless of how many rows are ranked.
    """
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks_df = (
        frame.groupBy(*within, count_col)
        .agg(F.count("*").alias("_tied"))
        .select(
            *within,
            count_col,
            (F.zeroifnull(F.sum("_tied").over(preceding_window)) + 1).alias(name)
        )
    )
    return join_groups(frame, ranks_df, [*within, count_col])


def with_row_index(
    frame: DataFrame,
    within: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a gapless zero-based row index per group by `order_cols`. Ties get consecutive indices.

    The rows are globally sorted and materialized, and the window runs only over per-partition row
    counts. The sort samples `frame`, which should be cheap to read twice.
    """
    sorted_df = frame.withColumn("_run", F.spark_partition_id()).orderBy(
        *within, *order_cols, "_run"
    )
    position_cols = {
        "_run": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    indexed_df = cut_lineage(sorted_df.withColumns(position_cols))
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum("_length").over(preceding_window)) - F.col("_first")
    offsets_df = (
        indexed_df.groupBy(*within, "_run")
        .agg(F.min(name).alias("_first"), F.count("*").alias("_length"))
        .select(*within, "_run", offset.alias("_shift"))
    )
    joined_df = join_groups(indexed_df, cut_lineage(offsets_df), [*within, "_run"])
    return joined_df.withColumn(name, F.col(name) + F.col("_shift")).drop(
        "_run", "_shift"
    )


def top_n_per_group(
    frame: DataFrame,
    within: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first `n` rows per group by `order_cols`, numbered from 1 in the column `name`.

    Spark applies the limit in each task before the shuffle (a partial WindowGroupLimit).
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_cols))
    return frame.withColumn(name, row_number).where(F.col(name) <= n)
