"""Causes of under- and overcounted activations: clones, resets, reflashes and device farms."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.functions.clock import (
    HOUR_SECONDS,
    to_epoch_day,
    earliest_day,
    latest_day,
    count_whole_periods,
)
from firstlight.functions.formats import (
    extract_ip_prefix,
    is_fifteen_digits,
    is_non_empty,
)
from firstlight.functions.identifiers import project_code
from firstlight.identity.handsets import extract_reported_imeis
from firstlight.model import (
    CLONE_INSTALL_THRESHOLD,
    DEVICE_KEY,
    HANDSET_KEY,
    NUMERIC_DUMPS,
    PROJECT_KEY,
    REPORT,
)
from firstlight.operators.columns import pack_struct
from firstlight.operators.joins import join_groups
from firstlight.operators.ranking import with_rank
from firstlight.operators.sequences import id_range_bucket, with_previous_value
from firstlight.plans.new_devices import new_installs, extract_observations
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage


def find_shared_imeis(
    reports: DataFrame, min_installs: int = CLONE_INSTALL_THRESHOLD
) -> DataFrame:
    """Find IMEIs reported in either slot by at least `min_installs` installs, ranked by count."""
    shared_imeis = (
        extract_reported_imeis(reports)
        .groupBy("imei")
        .agg(
            F.count_distinct("mid").alias("mids"),
            F.count_distinct(pack_struct(PROJECT_KEY)).alias("projects"),
            earliest_day("pt").alias("first_pt"),
            latest_day("pt").alias("last_pt"),
        )
        .where(F.col("mids") >= min_installs)
    )
    return with_rank(cut_lineage(shared_imeis), "mids", [], "clone_rank")


def classify_new_installs(
    observations: DataFrame, imei_history: DataFrame, mid_history: DataFrame
) -> DataFrame:
    """Count daily new installs by cause, based on whether their IMEI was seen on an earlier day."""
    observations = cut_lineage(observations)
    all_handsets = imei_history.select("pt", *HANDSET_KEY).union(
        observations.select("pt", *HANDSET_KEY)
    )
    project_first_seen = all_handsets.groupBy(*HANDSET_KEY).agg(
        F.min(to_epoch_day("pt")).alias("in_project_since")
    )
    global_first_seen = project_first_seen.groupBy("imei2").agg(
        F.min("in_project_since").alias("known_since")
    )
    cause = (
        F.when(~is_fifteen_digits("imei2"), "no_imei")
        .when(F.col("in_project_since") < to_epoch_day("pt"), "reset_or_clone")
        .when(F.col("known_since") < to_epoch_day("pt"), "other_project")
        .otherwise("new_handset")
    )
    return (
        new_installs(observations.dropna(subset="mid"), mid_history)
        # Pre-aggregate so a factory-default IMEI enters the joins as one row per day and project.
        .groupBy("pt", *HANDSET_KEY)
        .count()
        .transform(join_groups, project_first_seen, HANDSET_KEY)
        .transform(join_groups, global_first_seen, ["imei2"])
        .groupBy("pt", cause.alias("cause"))
        .agg(F.sum("count").alias("activations"))
    )


def count_reflash_flows(reports: DataFrame) -> DataFrame:
    """Count project transitions between consecutive reports of each raw (`imei`, `mid`) pair."""
    raw_handset_key = ("imei", "mid")
    project_reports = (
        reports.where(is_non_empty("imei") & is_non_empty("mid"))
        .select(*raw_handset_key, *REPORT, project_code().alias("to_project"))
        .distinct()
    )
    return (
        with_previous_value(
            project_reports,
            "to_project",
            raw_handset_key,
            REPORT,
            id_range_bucket(REPORT),
            "from_project",
        )
        .where(F.col("from_project") != F.col("to_project"))
        .groupBy("from_project", "to_project")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(*raw_handset_key).alias("handsets"),
            earliest_day("pt").alias("first_pt"),
        )
    )


def detect_bursts(
    first_reports: DataFrame, window_seconds: int = HOUR_SECONDS, min_devices: int = 5
) -> DataFrame:
    """Find IPs with at least `min_devices` first reports within `window_seconds`, and their peaks.

    Time is bucketed into periods of `window_seconds`, so a sliding window spans at most two.
    Each second's count is replicated into the previous period, and running sums per IP and period
    give every sliding window's total. This limits each window partition to two periods of
    per-second rows, however much traffic the IP has.
    """
    counts_per_second = (
        first_reports.where(
            extract_ip_prefix("ip").isNotNull() & (F.col("up_time") > 0)
        )
        .groupBy("ip", "up_time")
        .count()
        .withColumn("lent", F.explode(F.lit([0, 1])))
        .withColumn(
            "period",
            count_whole_periods(F.col("up_time"), window_seconds) - F.col("lent"),
        )
    )
    is_original = F.col("lent") == 0
    period_window = Window.partitionBy("ip", "period")
    preceding_window = period_window.orderBy(
        F.col("up_time") % window_seconds
    ).rangeBetween(Window.unboundedPreceding, -1)
    period_total = F.sum(F.when(is_original, F.col("count"))).over(period_window)
    # Sliding past a second subtracts its count and adds the count exactly one period later.
    running_delta = F.sum(
        F.when(is_original, -F.col("count")).otherwise(F.col("count"))
    ).over(preceding_window)
    return (
        counts_per_second.withColumn(
            "in_span", period_total + F.zeroifnull(running_delta)
        )
        .where(is_original)
        .groupBy("ip")
        .agg(
            F.max("in_span").alias("peak_devices"),
            F.min_by("up_time", F.struct(-F.col("in_span"), "up_time")).alias(
                "peak_start"
            ),
            F.sum("count").alias("new_devices"),
        )
        .where(F.col("peak_devices") >= min_devices)
    )


def cloned_imei_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cloned and factory-default IMEIs, which cause handsets to be undercounted."""
    return find_shared_imeis(
        Inputs(spark, data_dir).reports(*DEVICE_KEY, "pt", "imei", "imei2")
    )


def mid_activation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why new installs outnumber new handsets: resets, clones and reflashes."""
    inputs = Inputs(spark, data_dir)
    observations = extract_observations(inputs.delivery(), "mid")
    return classify_new_installs(
        observations, inputs.history("imei"), inputs.history("mid")
    )


def project_reflash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reflashes to another project's firmware, which double-count a handset's activation."""
    return count_reflash_flows(
        Inputs(spark, data_dir).reports(*DEVICE_KEY, *REPORT, "imei")
    )


def activation_farm_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IPs where many new devices are activated within an hour, a sign of faked sales."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.reports(*DEVICE_KEY, *REPORT, "ip", "up_time", dumps=NUMERIC_DUMPS)
    return detect_bursts(
        new_installs(reports.dropna(subset=list(DEVICE_KEY)), inputs.history("mid"))
    )
