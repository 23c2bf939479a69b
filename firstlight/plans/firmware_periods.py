"""Track each device's firmware history as validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.days import batch_days_by_count
from firstlight.functions.formats import is_non_empty
from firstlight.model import DEVICE_KEY, REPORT
from firstlight.operators.dedup import last_per_key
from firstlight.plans.ledger import day_of, find_unmerged_reports
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import build_schema
from firstlight.storage.scratch import new_scratch_path, staging
from firstlight.storage.upsert_table import UpsertTable

VERSION_INPUT_COLUMNS = (*DEVICE_KEY, *REPORT, "origin_version")

_SCHEMA = build_schema(
    *DEVICE_KEY, "valid_from", "valid_to", "origin_version", "previous_version"
)


def filter_versioned_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with non-null keys and a non-empty firmware version."""
    return (
        reports.select(*VERSION_INPUT_COLUMNS)
        .dropna()
        .where(is_non_empty("origin_version"))
    )


def get_latest_daily_versions(reports: DataFrame) -> DataFrame:
    """Return the last reported firmware version per device and day."""
    return last_per_key(
        filter_versioned_reports(reports), (*DEVICE_KEY, "pt"), REPORT
    ).drop("feed", "id")


def compute_period_changes(
    open_periods: DataFrame, daily_versions: DataFrame
) -> DataFrame:
    """Return the periods that later `daily_versions` start and the `open_periods` they close.

    Each window partition holds one device's open period and at most one row per day.
    """
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("valid_from")
    previous_version = F.coalesce(
        F.lag("origin_version").over(device_window), "previous_version"
    )
    candidate_periods = daily_versions.withColumn("valid_from", F.col("pt"))
    return (
        open_periods.unionByName(candidate_periods, allowMissingColumns=True)
        .withColumn("previous_version", previous_version)
        .where(~F.col("origin_version").eqNullSafe(F.col("previous_version")))
        .withColumn("valid_to", F.lead("valid_from").over(device_window))
        .where(F.isnotnull("pt") | F.isnotnull("valid_to"))
        .drop("pt")
    )


class FirmwarePeriods:
    """Table of firmware periods, updated with complete days in chronological order.

    A merge upserts only new or newly closed periods; a closed row supersedes its open version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark, path, _SCHEMA, (*DEVICE_KEY, "valid_from"), ["valid_to"]
        )

    def merge(self, reports: DataFrame) -> list[str]:
        """Merge a delivery of complete days and return the newly merged days.

        A late-arriving feed is rejected because it could change periods that are already closed.
        """
        ledger = self.table.notes().get("dumps", {})
        batch = find_unmerged_reports(reports, ledger)
        last_merged_day = max(map(day_of, ledger), default="")
        if not batch.days:
            return []
        if batch.days[0] <= last_merged_day:
            raise ValueError(
                f"a dump of {batch.days[0]} comes too late: {last_merged_day} is already merged; "
                "build the periods anew in another folder"
            )
        with staging(self.table.spark) as stage:
            daily_versions = stage(get_latest_daily_versions(batch.reports))
            open_periods = self.table.look_up(daily_versions, DEVICE_KEY).where(
                F.isnull("valid_to")
            )
            self.table.upsert(
                compute_period_changes(open_periods, daily_versions), dumps=batch.ledger
            )
        return batch.days

    def read(self) -> DataFrame:
        return self.table.read()


def firmware_version_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_per_merge: int = 14,
) -> DataFrame:
    """Merge the delivered days in batches of `days_per_merge` and return the stored periods."""
    inputs = Inputs(spark, data_dir)
    periods = FirmwarePeriods(
        spark, output_dir or new_scratch_path(spark, "firmware-periods")
    )
    reports = inputs.reports(*VERSION_INPUT_COLUMNS)
    for days in batch_days_by_count(inputs.delivered_days(), days_per_merge):
        periods.merge(reports.where(F.col("pt").isin(days)))
    return periods.read()
