"""Engagement reports: active devices, cohort retention and feed overlap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.functions.clock import to_epoch_day, format_epoch_day
from firstlight.functions.formats import is_non_empty
from firstlight.model import DEVICE_KEY, REPORT
from firstlight.operators.calendar import get_day_bounds, fill_missing_days
from firstlight.sources.inputs import Inputs

DAYS_PER_WEEK = 7


def collect_active_days(reports: DataFrame, mid_history: DataFrame) -> DataFrame:
    """Return each device's sorted, distinct active `days` and whether it is in history (`known`).

    The array size is bounded by the date range, regardless of how often the device reports.
    """
    devices = (
        reports.dropna(subset=list(DEVICE_KEY))
        .groupBy(*DEVICE_KEY)
        .agg(F.sort_array(F.collect_set(to_epoch_day("pt"))).alias("days"))
    )
    known_devices = (
        mid_history.select(*DEVICE_KEY).distinct().withColumn("known", F.lit(True))
    )
    return devices.join(known_devices, list(DEVICE_KEY), "left").fillna(
        {"known": False}
    )


def count_active_devices(reports: DataFrame, mid_history: DataFrame) -> DataFrame:
    """Count daily and rolling 7-day active devices per OEM, splitting the daily count by status.

    Each active day falls in seven rolling windows. Only the last `gap` of them (the days since the
    device was last active) do not already include the device, so the distinct count becomes a sum.
    """
    gap = F.col("day") - F.get("days", F.col("position") - 1)
    status = (
        F.when(gap <= DAYS_PER_WEEK, "continuing")
        .when(gap.isNull() & ~F.col("known"), "first_seen")
        .otherwise("returned")
    )
    activity = (
        collect_active_days(reports, mid_history)
        .select("oem", "known", "days", F.posexplode("days").alias("position", "day"))
        .groupBy(
            "oem",
            "day",
            F.least(gap, F.lit(DAYS_PER_WEEK)).alias("gap"),
            status.alias("kind"),
        )
        .count()
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1))))
    )
    is_active_day = F.col("ahead") == 0
    counts = activity.groupBy("oem", (F.col("day") + F.col("ahead")).alias("day")).agg(
        _devices(is_active_day).alias("active"),
        _devices(F.col("ahead") >= DAYS_PER_WEEK - F.col("gap")).alias("active_7_days"),
        *(
            _devices(is_active_day & (F.col("kind") == name)).alias(name)
            for name in ("first_seen", "continuing", "returned")
        ),
    )
    filled_counts = fill_missing_days(
        counts, ["oem"], *get_day_bounds(reports, to_epoch_day("pt"))
    )
    return filled_counts.withColumn("day", format_epoch_day("day")).withColumnRenamed(
        "day", "pt"
    )


def _devices(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def compute_retention(reports: DataFrame, mid_history: DataFrame) -> DataFrame:
    """Compute N-day (`active`) and rolling (`surviving`) new-device retention by cohort and age."""
    counts = (
        collect_active_days(reports, mid_history)
        .where(~F.col("known"))
        .withColumns({"cohort": F.array_min("days"), "last_day": F.array_max("days")})
        .select("cohort", "last_day", F.explode("days").alias("day"))
        .groupBy("cohort", "day")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("day") == F.col("last_day")).alias("leaving"),
        )
    )
    _, last_day = get_day_bounds(reports, to_epoch_day("pt"))
    cohort_window = Window.partitionBy(
        "cohort"
    )  # Each partition has only one row per day.
    return (
        fill_missing_days(counts, ["cohort"], None, last_day)
        .select(
            format_epoch_day("cohort").alias("cohort_pt"),
            (F.col("day") - F.col("cohort")).alias("age_days"),
            F.sum("leaving").over(cohort_window).alias("cohort_size"),
            "active",
            F.sum("leaving")
            .over(cohort_window.orderBy(F.desc("day")))
            .alias("surviving"),
        )
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def count_by_feed_set(reports: DataFrame) -> DataFrame:
    """Count installs and their distinct reports by the exact set of feeds they report through."""
    installs = (
        reports.select("mid", *REPORT)
        .where(is_non_empty("mid"))
        .distinct()
        .groupBy("mid")
        .agg(
            F.array_join(F.sort_array(F.collect_set("feed")), ",").alias("feeds"),
            F.count("*").alias("reports"),
        )
    )
    return installs.groupBy("feeds").agg(
        F.count("*").alias("mids"), F.sum("reports").alias("reports")
    )


def active_device_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily (new, continuing and returning) and weekly active devices per OEM."""
    inputs = Inputs(spark, data_dir)
    return count_active_devices(
        inputs.reports(*DEVICE_KEY, "pt"), inputs.history("mid")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each daily cohort of new devices that is active on subsequent days."""
    inputs = Inputs(spark, data_dir)
    return compute_retention(inputs.reports(*DEVICE_KEY, "pt"), inputs.history("mid"))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure install overlap between feeds to show the coverage lost by retiring a feed."""
    return count_by_feed_set(Inputs(spark, data_dir).reports("mid", *REPORT))
