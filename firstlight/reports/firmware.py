"""Firmware version adoption and upgrade path reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.functions.clock import to_epoch_day, format_epoch_day
from firstlight.model import DEVICE_KEY, PRODUCT_KEY, REPORT
from firstlight.operators.calendar import get_day_bounds, fill_missing_days
from firstlight.operators.graph import shortest_path_lengths
from firstlight.operators.ranking import with_share
from firstlight.operators.sequences import id_range_bucket, with_previous_value
from firstlight.plans.firmware_periods import (
    VERSION_INPUT_COLUMNS,
    get_latest_daily_versions,
    filter_versioned_reports,
)
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage

_VERSION_KEY = (*PRODUCT_KEY, "origin_version")


def compute_adoption(reports: DataFrame) -> DataFrame:
    """Count devices per version and day, carrying forward each device's last reported version.

    Each version change becomes a +1 and a -1 delta. A running sum per version gives the counts,
    which avoids expanding to one row per device and calendar day.
    """
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("pt")
    daily_deltas = (
        get_latest_daily_versions(reports)
        .withColumnRenamed("origin_version", "taken")
        .withColumn("left", F.lag("taken").over(device_window))
        .where(~F.col("taken").eqNullSafe(F.col("left")))
        .unpivot([*PRODUCT_KEY, "pt"], ["taken", "left"], "move", "origin_version")
        .dropna(subset="origin_version")
        .groupBy(*_VERSION_KEY, to_epoch_day("pt").alias("day"))
        .agg(F.sum(F.when(F.col("move") == "taken", 1).otherwise(-1)).alias("change"))
    )
    _, last_day = get_day_bounds(reports, to_epoch_day("pt"))
    device_count = F.sum("change").over(
        Window.partitionBy(*_VERSION_KEY).orderBy("day")
    )
    daily_counts = (
        fill_missing_days(daily_deltas, _VERSION_KEY, None, last_day)
        .select(
            format_epoch_day("day").alias("pt"),
            *_VERSION_KEY,
            device_count.alias("devices")
        )
        .where(F.col("devices") > 0)
    )
    return with_share(cut_lineage(daily_counts), "devices", ["pt", *PRODUCT_KEY])


def count_version_transitions(reports: DataFrame) -> DataFrame:
    """Count distinct devices per product and version transition from `start` to `end`."""
    deduplicated = (
        filter_versioned_reports(reports)
        .distinct()
        .withColumnRenamed("origin_version", "end")
    )
    return (
        with_previous_value(
            deduplicated, "end", DEVICE_KEY, REPORT, id_range_bucket(REPORT), "start"
        )
        .where(F.col("start") != F.col("end"))
        .select(*DEVICE_KEY, "start", "end")
        .distinct()
        .groupBy(*PRODUCT_KEY, "start", "end")
        .agg(F.count("*").alias("direct_devices"))
    )


def compute_upgrade_distances(transitions: DataFrame) -> DataFrame:
    """Compute the shortest path length from each version of a product to every reachable one."""
    transitions = cut_lineage(transitions)
    return (
        shortest_path_lengths(transitions, PRODUCT_KEY)
        .join(transitions, [*PRODUCT_KEY, "start", "end"], "left")
        .fillna({"direct_devices": 0})
        .withColumnsRenamed({"start": "from_version", "end": "to_version"})
    )


def firmware_adoption_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily firmware version distribution of each product's known devices."""
    return compute_adoption(Inputs(spark, data_dir).reports(*VERSION_INPUT_COLUMNS))


def firmware_upgrade_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum number of observed updates between a product's firmware versions."""
    return compute_upgrade_distances(
        count_version_transitions(
            Inputs(spark, data_dir).reports(*VERSION_INPUT_COLUMNS)
        )
    )
