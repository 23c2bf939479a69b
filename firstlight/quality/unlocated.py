"""Diagnose the unlocated reports dropped by the activation job and impute their locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from firstlight.functions.clock import to_epoch_day
from firstlight.functions.formats import extract_ip_prefix, is_non_empty
from firstlight.model import ADDRESS_KEY, LOOKUP_KEY, PROTOCOLS, REPORT
from firstlight.operators.columns import union_all
from firstlight.operators.dedup import first_per_key
from firstlight.operators.joins import join_salted, with_match_flag
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import build_schema
from firstlight.storage.day_table import DayTable
from firstlight.storage.scratch import cut_lineage, new_scratch_path

QUARANTINE_SCHEMA = build_schema(*REPORT, *ADDRESS_KEY, "reason", id=LongType())

# Partial-match reasons in priority order, each mapped to the join key column that differs.
_NEAR_MISSES = {"other_protocol": "protocol", "other_day": "pt", "other_ip": "ip"}

_LOCATION_COLUMNS = ("country_en", "province_zh", "city_zh")


def find_unlocated_reports(reports: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return distinct reports with no lookup matching their protocol, day and address key.

    The result is materialized because it is small and downstream steps read it more than once.
    """
    lookup_keys = lookups.select(*LOOKUP_KEY).distinct()
    return cut_lineage(
        join_salted(reports, lookup_keys, LOOKUP_KEY, "left_anti").distinct()
    )


def with_reason(unlocated: DataFrame, lookups: DataFrame) -> DataFrame:
    """Label each unlocated report with the first applicable `reason`.

    Every partial match shares the report's IMEI and install ID, so a single semi join reduces the
    lookups to the few needed by the three partial-match checks. Each lookup key is checked once.
    """
    installs = unlocated.select("imei", "mid").distinct()
    lookup_keys = join_salted(
        lookups.select(*LOOKUP_KEY), installs, installs.columns, "left_semi"
    )
    candidate_keys = cut_lineage(lookup_keys.distinct())
    unmatched_keys = unlocated.select(*LOOKUP_KEY).dropna().distinct()
    for reason_name, excluded_column in _NEAR_MISSES.items():
        join_keys = [name for name in LOOKUP_KEY if name != excluded_column]
        unmatched_keys = with_match_flag(
            unmatched_keys, candidate_keys, join_keys, reason_name
        )
    reason = F.coalesce(
        *(F.when(F.col(name), name) for name in _NEAR_MISSES), F.lit("no_lookup")
    )
    reasons = unmatched_keys.select(*LOOKUP_KEY, reason.alias("reason"))
    classified = join_salted(unlocated, reasons, LOOKUP_KEY, "left").fillna(
        {"reason": "null_key"}
    )
    return classified.select(*QUARANTINE_SCHEMA.names)


def impute_city_by_ip_block(unlocated: DataFrame, lookups: DataFrame) -> DataFrame:
    """Impute each report's city as the most frequent city among lookups in its IP block."""
    ip_block = extract_ip_prefix("ip").alias("ip_block")
    city_counts = (
        lookups.select("pt", "protocol", "id", ip_block, "city_zh")
        .where(F.isnotnull("ip_block") & is_non_empty("city_zh"))
        .distinct()
        .groupBy("ip_block", "city_zh")
        .count()
    )
    top_cities = city_counts.groupBy("ip_block").agg(
        F.min_by("city_zh", F.struct(-F.col("count"), "city_zh")).alias("city_zh"),
        F.max("count").alias("votes"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    imputed = join_salted(
        unlocated.select(*REPORT, ip_block), top_cities, ["ip_block"], "left"
    )
    return imputed.select(*REPORT, *top_cities.columns)


def impute_location_by_nearest_lookup(
    unlocated: DataFrame, lookups: DataFrame, max_days: int = 3
) -> DataFrame:
    """Impute each report's location from its install's nearest lookup within `max_days`.

    Both sides are deduplicated to one row per install and day, then each report day is exploded
    into its surrounding days. This keeps the join small for installs with many reports and lookups.
    """
    valid_lookups = lookups.where(is_non_empty("mid") & F.isnotnull("country_en"))
    daily_lookups = first_per_key(
        valid_lookups.select("mid", "pt", "protocol", "id", *_LOCATION_COLUMNS),
        ["mid", "pt"],
        ["protocol", "id"],
    ).select("mid", to_epoch_day("pt").alias("day"), *_LOCATION_COLUMNS)
    offsets = F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))
    candidates = (
        unlocated.select("mid", "pt").distinct().withColumn("day_offset", offsets)
    )
    candidates = candidates.withColumn("day", to_epoch_day("pt") + F.col("day_offset"))
    matches = candidates.join(daily_lookups, ["mid", "day"]).withColumn(
        "distance", F.abs("day_offset")
    )
    nearest = first_per_key(matches, ["mid", "pt"], ["distance", "day_offset"])
    return join_salted(unlocated, nearest, ["mid", "pt"], "left").select(
        *REPORT, "day_offset", *_LOCATION_COLUMNS
    )


def quarantine_unlocated_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unlocated reports and their reasons to a day-partitioned table and return them."""
    inputs = Inputs(spark, data_dir)
    table = DayTable(
        spark, output_dir or new_scratch_path(spark, "quarantine"), QUARANTINE_SCHEMA
    )
    days = inputs.delivered_days(PROTOCOLS)
    table.replace(with_reason(_load_unlocated_reports(inputs), inputs.lookups()), days)
    return table.read(days)


def locate_by_ip_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a city for each unlocated report from the most frequent city in its IP block."""
    inputs = Inputs(spark, data_dir)
    return impute_city_by_ip_block(_load_unlocated_reports(inputs), inputs.lookups())


def locate_by_nearest_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a location for each unlocated report from its install's lookups on nearby days."""
    inputs = Inputs(spark, data_dir)
    return impute_location_by_nearest_lookup(
        _load_unlocated_reports(inputs), inputs.lookups()
    )


def _load_unlocated_reports(inputs: Inputs) -> DataFrame:
    reports = union_all(
        dump.select(*REPORT, *ADDRESS_KEY, F.lit(protocol).alias("protocol"))
        for protocol, dump in inputs.dumps(PROTOCOLS).items()
    )
    return find_unlocated_reports(reports, inputs.lookups())
