"""Backfill late-arriving dumps for days that are already finished."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.operators.calendar import create_days_df
from firstlight.plans.job import ActivationJob
from firstlight.storage.day_table import DayTable
from firstlight.storage.scratch import cut_lineage


def backfill_late_dump(
    job: ActivationJob, day: str, summary_days: Sequence[str]
) -> DataFrame:
    """Reprocess `day` and all later days; return the before and after totals for `summary_days`.

    If `day` is not finished yet, the dump is not late and nothing is reprocessed.
    """
    counts_table = job.warehouse.daily_counts
    totals_before = cut_lineage(_totals(counts_table, summary_days, "before"))
    if day <= job.warehouse.finished_day():
        job.redo_from(day)
    return (
        create_days_df(counts_table.spark, summary_days)
        .join(totals_before, "pt", "left")
        .join(_totals(counts_table, summary_days, "after"), "pt", "left")
        .select("pt", "imei_before", "imei_after", "mid_before", "mid_after")
        .fillna(0)
    )


def _totals(counts_table: DayTable, days: Sequence[str], suffix: str) -> DataFrame:
    return (
        counts_table.read(days)
        .groupBy("pt")
        .agg(
            F.sum("imei_sum").alias(f"imei_{suffix}"),
            F.sum("mid_sum").alias(f"mid_{suffix}"),
        )
    )
