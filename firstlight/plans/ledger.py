"""Distinguish new dumps from replayed ones so that incremental merges are idempotent."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UnmergedBatch:
    """The `reports` from unmerged dumps, their `days`, and the `ledger` to save after merging."""

    reports: DataFrame
    days: list[str]
    ledger: dict[str, int]


def find_unmerged_reports(
    reports: DataFrame, ledger: Mapping[str, int]
) -> UnmergedBatch:
    """Find unmerged reports using `ledger`, which maps each merged "<day>/<feed>" to its report count.

    A late-arriving feed is new even if its day is already in the ledger. A dump redelivered with a
    different report count is not a replay and is rejected, as merging it would double-count reports.
    """
    dump = F.concat_ws("/", "pt", "feed")
    report_counts = dict(reports.groupBy(dump).agg(F.count_distinct("id")).collect())
    for name in sorted(report_counts.keys() & ledger.keys()):
        if report_counts[name] != ledger[name]:
            raise ValueError(
                f"{name} was merged with {ledger[name]} reports, not {report_counts[name]}"
            )
    new_dumps = sorted(report_counts.keys() - ledger.keys())
    days = sorted({day_of(name) for name in new_dumps})
    is_new = F.col("pt").isin(days) & dump.isin(new_dumps)
    return UnmergedBatch(reports.where(is_new), days, {**ledger, **report_counts})


def day_of(dump: str) -> str:
    return dump.partition("/")[0]
