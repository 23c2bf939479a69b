"""Data quality audits for format rule outcomes, carrier codes and IMEI validity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.functions.carriers import normalize_carrier_code
from firstlight.functions.formats import FORMAT_RULES
from firstlight.functions.identifiers import classify_imei
from firstlight.sources.inputs import Inputs


def count_rule_outcomes(reports: DataFrame) -> DataFrame:
    """Count null, unchanged, truncated and zeroed values per day, feed and format rule."""
    value_length = F.col("whole")
    match_length = F.col("matched")
    return (
        reports.select(
            "pt", "feed", F.inline(F.array(*map(_match_lengths, FORMAT_RULES)))
        )
        .groupBy("pt", "feed", "column_name")
        .agg(
            F.count_if(value_length.isNull()).alias("null_values"),
            F.count_if((match_length > 0) & (match_length == value_length)).alias(
                "kept"
            ),
            F.count_if((match_length > 0) & (match_length < value_length)).alias("cut"),
            F.count_if(match_length == 0).alias("zeroed"),
        )
    )


def _match_lengths(column: str) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.octet_length(column).alias("whole"),
        F.octet_length(F.regexp_extract(column, FORMAT_RULES[column], 0)).alias(
            "matched"
        ),
    )


def count_carrier_spellings(reports: DataFrame) -> DataFrame:
    """Count reports per raw `brands` value, then normalize each value once to a carrier code."""
    brand_counts = reports.groupBy("brands").agg(F.count("*").alias("reports"))
    return brand_counts.select(
        "brands", normalize_carrier_code("brands").alias("code"), "reports"
    )


def summarise_imei_validity(reports: DataFrame) -> DataFrame:
    """Count reports and distinct IMEIs by OEM and verdict, validating each IMEI once per OEM."""
    oem_window = Window.partitionBy(
        "oem"
    )  # At most five rows per partition, one per verdict.
    return (
        reports.groupBy("oem", "imei")
        .count()
        .groupBy("oem", classify_imei("imei").alias("verdict"))
        .agg(F.sum("count").alias("reports"), F.count("imei").alias("imeis"))
        .withColumn("share", F.col("reports") / F.sum("reports").over(oem_window))
    )


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each format rule's outcomes per day and feed, including unlocated reports."""
    return count_rule_outcomes(
        Inputs(spark, data_dir).reports("pt", "feed", *FORMAT_RULES)
    )


def normalize_carrier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw SIM 1 carrier value with its normalized code and report count."""
    return count_carrier_spellings(Inputs(spark, data_dir).reports("brands"))


def imei_validity_by_oem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each OEM's reports by IMEI validity to show how many are reliable for device counts."""
    return summarise_imei_validity(Inputs(spark, data_dir).reports("oem", "imei"))
