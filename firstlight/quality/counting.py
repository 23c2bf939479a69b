"""Audits of the activation counts: the daily funnel and the impact of deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.functions.clock import to_epoch_day, format_epoch_day
from firstlight.functions.identifiers import normalize_imei_order
from firstlight.model import HANDSET_KEY, HISTORY_KEYS
from firstlight.operators.columns import union_all, union_allow_missing
from firstlight.operators.dedup import aggregate_per_key
from firstlight.operators.first_seen import get_first_seen_rows, has_null
from firstlight.plans.new_devices import extract_observations, with_imei_pair
from firstlight.plans.runs import clean_dimensions
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage

# Dimensions that can differ between reports from the same device on the same day.
UNSTABLE_DIMENSIONS = (
    "origin_version",
    "resolution",
    "brands",
    "release",
    "language",
    "sdkversion",
    "sim1_carrier",
    "country_en",
    "province_en",
    "city_en",
)


def compute_funnel(
    reports: DataFrame, observations: DataFrame, imei_history: DataFrame
) -> DataFrame:
    """Count raw `reports`, geolocated `observations`, distinct keys and new keys per day."""
    known_keys = (
        imei_history.select(*HANDSET_KEY).distinct().withColumn("known", F.lit(True))
    )
    handset_window = Window.partitionBy(
        *HANDSET_KEY
    )  # At most one row per day for each key.
    day_keys = (
        observations.groupBy("pt", *HANDSET_KEY)
        .count()
        .join(known_keys, list(HANDSET_KEY), "left")
        .withColumn("first_pt", F.min("pt").over(handset_window))
    )
    in_history = F.isnotnull("known")
    seen_earlier = (
        ~in_history & ~has_null(HANDSET_KEY) & (F.col("first_pt") < F.col("pt"))
    )
    geolocated_counts = day_keys.groupBy("pt").agg(
        F.sum("count").alias("located_reports"),
        F.count("*").alias("day_keys"),
        F.count_if(in_history).alias("in_history"),
        F.count_if(seen_earlier).alias("seen_earlier"),
        F.count_if(~in_history & ~seen_earlier).alias("new_keys"),
        F.count_if(has_null(HANDSET_KEY)).alias("null_keys"),
    )
    raw_counts = reports.groupBy("pt").agg(F.count("*").alias("raw_reports"))
    return raw_counts.join(geolocated_counts, "pt", "left").fillna(0)


def count_dimension_conflicts(
    detail: DataFrame,
    imei_history: DataFrame,
    dimensions: Sequence[str] = UNSTABLE_DIMENSIONS,
) -> DataFrame:
    """Count new handsets whose same-day reports have conflicting values, per day and dimension."""
    handset_days = aggregate_per_key(
        detail.withColumns(normalize_imei_order()),
        (*HANDSET_KEY, "pt"),
        *(_has_multiple_values(name).alias(name) for name in dimensions),
    )
    return (
        get_first_seen_rows(handset_days, imei_history, HANDSET_KEY, ["pt"])
        .groupBy("pt")
        .agg(
            F.count("*").alias("new_devices"),
            *(F.count_if(name).alias(name) for name in dimensions),
        )
        .unpivot(["pt", "new_devices"], list(dimensions), "dimension", "ambiguous")
        .select("pt", "dimension", "new_devices", "ambiguous")
        .withColumn("share", F.col("ambiguous") / F.col("new_devices"))
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple values (including null) without a distinct count."""
    partly_null = F.count(column).between(1, F.count("*") - 1)
    return partly_null | ~F.min(column).eqNullSafe(F.max(column))


def count_lookup_losses(
    reports: DataFrame, observations: DataFrame, imei_history: DataFrame
) -> DataFrame:
    """Count new handsets by first report day, split into geolocated on time, late or never.

    Handsets with a null key column are excluded because they can't be tracked across days.
    """
    day = to_epoch_day("pt")
    delay = F.col("counted") - F.col("day")
    combined = union_allow_missing(
        [
            reports.select(*HANDSET_KEY, day.alias("day")),
            observations.select(*HANDSET_KEY, day.alias("counted")),
            imei_history.select(*HANDSET_KEY, day.alias("known")),
        ]
    )
    return (
        combined.dropna(subset=list(HANDSET_KEY))
        .groupBy(*HANDSET_KEY)
        .agg(*(F.min(name).alias(name) for name in ("day", "counted", "known")))
        .where(F.isnull("known"))
        .groupBy(format_epoch_day("day").alias("pt"))
        .agg(
            F.count("*").alias("new_handsets"),
            F.count_if(delay == 0).alias("counted_on_time"),
            F.count_if(delay > 0).alias("counted_late"),
            F.count_if(delay.isNull()).alias("never_counted"),
            F.avg(F.nullifzero(delay)).alias("mean_days_late"),
        )
    )


def audit_history_keys(
    history: DataFrame, observations: DataFrame, key_cols: Sequence[str], first_day: str
) -> DataFrame:
    """Reconcile non-null `history` keys against `observations`, per day from `first_day` on.

    A key is already known if it is in the history before `first_day`. Otherwise it is confirmed
    if first observed on its recorded day, misdated if first observed on another day, and
    unfounded if it appears in no geolocated report.
    """
    day = to_epoch_day("pt")
    is_open_day = F.col("pt") >= first_day
    combined = union_allow_missing(
        [
            history.select(
                *key_cols,
                F.when(is_open_day, day).alias("noted"),
                (~is_open_day).alias("known"),
            ),
            observations.select(*key_cols, day.alias("seen")),
        ]
    )
    day_keys = (
        combined.dropna(subset=list(key_cols))
        .groupBy(*key_cols, "noted")
        .agg(F.some("known").alias("known"), F.min("seen").alias("seen"))
    )
    key_window = Window.partitionBy(*key_cols)  # At most one row per day for each key.
    is_known = F.col("known")
    first_seen_day = F.col("seen")
    return (
        day_keys.withColumns(
            {name: F.max(name).over(key_window) for name in ("known", "seen")}
        )
        .dropna(subset="noted")
        .groupBy(format_epoch_day("noted").alias("pt"))
        .agg(
            F.count("*").alias("stray_keys"),
            F.count_if(is_known).alias("already_known"),
            F.count_if(~is_known & (first_seen_day == F.col("noted"))).alias(
                "confirmed"
            ),
            F.count_if(~is_known & (first_seen_day != F.col("noted"))).alias(
                "misdated"
            ),
            F.count_if(~is_known & first_seen_day.isNull()).alias("unfounded"),
        )
    )


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from raw reports to new handsets."""
    inputs = Inputs(spark, data_dir)
    observations = extract_observations(inputs.delivery())
    return compute_funnel(inputs.reports("pt"), observations, inputs.history("imei"))


def kept_report_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the daily dimension breakdown depends on the report deduplication keeps."""
    inputs = Inputs(spark, data_dir)
    return count_dimension_conflicts(clean_dimensions(inputs), inputs.history("imei"))


def activations_lost_to_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many new handsets are counted late, or never, due to a missing geo lookup."""
    inputs = Inputs(spark, data_dir)
    observations = extract_observations(inputs.delivery())
    reports = with_imei_pair(inputs.reports("pt", "imei", *HANDSET_KEY))
    return count_lookup_losses(reports, observations, inputs.history("imei"))


def stray_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the keys that a failed run left in the history tables, per day."""
    inputs = Inputs(spark, data_dir)
    observations = cut_lineage(extract_observations(inputs.delivery(), "mid"))
    return union_all(
        audit_history_keys(
            inputs.table(f"{kind}_history"), observations, key_cols, inputs.first_day
        ).select(F.lit(kind).alias("kind"), "*")
        for kind, key_cols in HISTORY_KEYS.items()
    )
