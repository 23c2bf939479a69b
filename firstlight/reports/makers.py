"""Activation trends per OEM. Window functions here run over daily or weekly aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.days import add_days
from firstlight.functions.arrays import array_median
from firstlight.functions.clock import to_epoch_day, format_epoch_day
from firstlight.model import HANDSET_KEY
from firstlight.operators.calendar import get_day_bounds, fill_missing_days
from firstlight.operators.joins import with_match_flag
from firstlight.operators.ranking import with_rank, with_share
from firstlight.plans.new_devices import activations
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage


def count_daily_activations(
    history: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return (`oem`, `day`, `activations`), counting each non-null key on its first-seen day."""
    first_seen = (
        history.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(F.min(to_epoch_day("pt")).alias("day"))
    )
    return cut_lineage(
        first_seen.groupBy("oem", "day").agg(F.count("*").alias("activations"))
    )


def compute_installed_base(new_handsets: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and cumulative counts of `new_handsets` per OEM."""
    daily_counts = cut_lineage(
        new_handsets.select("pt", *HANDSET_KEY)
        .dropna(subset="oem")
        .distinct()
        .groupBy("oem", to_epoch_day("pt").alias("day"))
        .agg(F.count("*").alias("activations"))
    )
    _, last_day = get_day_bounds(daily_counts)
    oem_window = Window.partitionBy("oem").orderBy("day")
    return fill_missing_days(daily_counts, ["oem"], None, last_day).select(
        "oem",
        format_epoch_day("day").alias("pt"),
        "activations",
        F.sum("activations").over(oem_window.rowsBetween(-6, 0)).alias("last_7_days"),
        F.sum("activations").over(oem_window).alias("installed_base"),
    )


def compute_weekly_shares(daily_counts: DataFrame) -> DataFrame:
    """Compute each OEM's weekly share, rank and week-over-week change. Weeks start on Monday."""
    week_start = F.col("day") - F.weekday(F.date_from_unix_date("day"))
    weekly_counts = daily_counts.groupBy(week_start.alias("week"), "oem").agg(
        F.sum("activations").alias("activations")
    )
    ranked = with_rank(weekly_counts, "activations", ["week"], "oem_rank")
    shares = with_share(ranked, "activations", ["week"])
    following_weeks = weekly_counts.select((F.col("week") + 7).alias("week"))
    previous_week_window = (
        Window.partitionBy("oem").orderBy("week").rangeBetween(-7, -7)
    )
    share_change = F.col("share") - F.zeroifnull(
        F.sum("share").over(previous_week_window)
    )
    return with_match_flag(shares, following_weeks, ["week"], "comparable").select(
        format_epoch_day("week").alias("week_start"),
        "oem",
        "activations",
        "share",
        F.when(F.col("comparable"), share_change).alias("share_change"),
        F.col("oem_rank").cast("int"),
    )


def detect_spikes(
    daily_counts: DataFrame,
    last_day: str,
    baseline_days: int = 15,
    score_threshold: float = 6,
) -> DataFrame:
    """Score each day against the median and median absolute deviation of the preceding days.

    Medians prevent one spike from masking the next. `baseline_days` should be odd so that both
    statistics are integers.
    """
    first_day, _ = get_day_bounds(daily_counts)
    baseline_window = (
        Window.partitionBy("oem").orderBy("day").rowsBetween(-baseline_days, -1)
    )
    deviations = F.transform("recent", lambda count: F.abs(count - F.col("baseline")))
    score = (F.col("activations") - F.col("baseline")) / F.greatest("spread", F.lit(1))
    return (
        fill_missing_days(
            daily_counts, ["oem"], first_day, to_epoch_day(F.lit(last_day))
        )
        .withColumn("recent", F.collect_list("activations").over(baseline_window))
        .where(F.size("recent") == baseline_days)
        .withColumn("baseline", array_median("recent").cast("bigint"))
        .withColumn("spread", array_median(deviations).cast("bigint"))
        .select(
            "oem",
            format_epoch_day("day").alias("pt"),
            "activations",
            "baseline",
            "spread",
        )
        .withColumns({"score": score, "flagged": F.abs(score) > score_threshold})
    )


def installed_base_by_oem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each OEM's installed base across the legacy history and the daily deliveries."""
    inputs = Inputs(spark, data_dir)
    new_handsets = inputs.history("imei").unionByName(
        activations(inputs), allowMissingColumns=True
    )
    return compute_installed_base(new_handsets)


def weekly_oem_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each OEM's weekly share of the activations in the legacy history."""
    return compute_weekly_shares(
        count_daily_activations(Inputs(spark, data_dir).history("imei"), HANDSET_KEY)
    )


def activation_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days in the legacy history on which an OEM's activations spike or drop sharply."""
    inputs = Inputs(spark, data_dir)
    daily_counts = count_daily_activations(inputs.history("imei"), HANDSET_KEY)
    return detect_spikes(daily_counts, last_day=add_days(inputs.first_day, -1))
