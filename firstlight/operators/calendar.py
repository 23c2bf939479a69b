"""Gap filling for daily time series. `day` holds epoch days from `functions.clock.to_epoch_day`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.functions.clock import explode_day_range


def create_days_df(spark: SparkSession, days: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row for each of `days`, in the column `pt`."""
    days_array = F.lit(list(days)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(days_array).alias("pt"))


def get_day_bounds(
    df: DataFrame, day_col: Column | str = "day"
) -> tuple[Column, Column]:
    """Return the minimum and maximum day of `df` as scalar subqueries, usable on any DataFrame."""
    return df.agg(F.min(day_col)).scalar(), df.agg(F.max(day_col)).scalar()


def fill_missing_days(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    first_day: Column | None,
    last_day: Column,
) -> DataFrame:
    """Return one row per group and `day` from `first_day` through `last_day`, zero-filling gaps.

    `counts_df` must be unique per group and day, with no rows before `first_day`. If `first_day` is
    None, each group starts on its own earliest day. Window size is bounded by the number of days.
    """
    window = Window.partitionBy(*group_cols).orderBy("day")
    start = F.col("day")
    if first_day is not None:
        start = F.when(F.row_number().over(window) == 1, first_day).otherwise(start)
    exploded_df = (
        counts_df.withColumn("_last", last_day)
        .where(F.col("day") <= F.col("_last"))
        .withColumns(
            {"_from": start, "_to": F.coalesce(F.lead("day").over(window) - 1, "_last")}
        )
        .withColumn("_day", explode_day_range("_from", "_to"))
    )
    is_observed_day = F.col("_day") == F.col("day")
    measures = [
        F.when(is_observed_day, F.col(name)).otherwise(0).alias(name)
        for name in counts_df.columns
        if name not in (*group_cols, "day")
    ]
    return exploded_df.select(*group_cols, F.col("_day").alias("day"), *measures)
