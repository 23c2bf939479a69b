"""Repartition rows into single-day partitions of bounded size for day-partitioned writes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# About 150 MB of full-width reports, which a task can sort and write without spilling.
_ROWS_PER_TASK = 1 << 17

# Lower bound on the target task size, to avoid creating small files just to increase parallelism.
_MIN_ROWS_PER_TASK = 1 << 14


def count_rows_per_day(df: DataFrame) -> dict[str, int]:
    """Collect the row count for each day. The result size is bounded by the number of days."""
    return dict(df.select("pt").dropna().groupBy("pt").count().collect())


def rows_per_wave(spark: SparkSession) -> int:
    """Return the number of rows needed to give every core in the cluster one full task."""
    return spark.sparkContext.defaultParallelism * _ROWS_PER_TASK


@dataclass(frozen=True)
class DayPartitioning:
    """A partitioning scheme in which `tasks` maps each day to its number of partitions."""

    tasks: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Compute the partitioning for `df`. Eagerly counts its rows by `pt`."""
        row_counts = count_rows_per_day(df)
        rows_per_core = (
            sum(row_counts.values()) / df.sparkSession.sparkContext.defaultParallelism
        )
        rows_per_task = min(max(rows_per_core, _MIN_ROWS_PER_TASK), _ROWS_PER_TASK)
        return cls(
            {day: ceil(row_counts[day] / rows_per_task) for day in sorted(row_counts)}
        )

    def deal(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Filter to the days in `tasks`, repartition by day and key, and add partition id `_task`.

        Grouping or joining the results on keys that include `_task` needs no further shuffle.
        """
        if not self.tasks:
            return df.limit(0).withColumn("_task", F.lit(0))
        days = list(self.tasks)
        task_counts = list(self.tasks.values())
        end_offset, task_count = (
            F.try_element_at(F.map_from_arrays(F.lit(days), F.lit(values)), F.col("pt"))
            for values in (list(accumulate(task_counts)), task_counts)
        )
        task_id = F.coalesce(
            (end_offset - 1 - F.pmod(F.xxhash64(*key_cols), task_count)).cast("int"),
            F.lit(0),
        )
        assigned_df = df.where(F.col("pt").isin(days)).withColumn("_task", task_id)
        return assigned_df.repartitionById(sum(task_counts), "_task")
