"""Step 3: find the first-seen report for each new handset and install.

A device's *first-seen report* is its earliest report, ordered by day, feed and id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.clock import earliest_day
from firstlight.functions.formats import apply_format_rule
from firstlight.functions.identifiers import normalize_imei_order
from firstlight.model import DEVICE_KEY, HANDSET_KEY, PROJECT_KEY, REPORT
from firstlight.operators.columns import union_all
from firstlight.operators.first_seen import get_first_seen_rows
from firstlight.plans.unify import unify_reports
from firstlight.sources.delivery import Delivery
from firstlight.sources.inputs import Inputs


def new_handsets(reports: DataFrame, imei_history: DataFrame) -> DataFrame:
    """Return first-seen reports for IMEIs new to their project, with the IMEI order normalized.

    If `reports` has no `imei` column, `imei2` must already hold the larger IMEI.
    """
    normalized = (
        reports.withColumns(normalize_imei_order())
        if "imei" in reports.columns
        else reports
    )
    return get_first_seen_rows(normalized, imei_history, HANDSET_KEY, REPORT)


def new_installs(reports: DataFrame, mid_history: DataFrame) -> DataFrame:
    """Return first-seen reports for install IDs new to their project."""
    return get_first_seen_rows(reports, mid_history, DEVICE_KEY, REPORT)


def new_devices(
    reports: DataFrame, imei_history: DataFrame, mid_history: DataFrame
) -> DataFrame:
    """Return first-seen reports for handsets (null `mid`) and installs (null `imei2`) in one pass."""
    key_columns = (*PROJECT_KEY, "kind", "identity")
    other_columns = [
        name for name in reports.columns if name not in ("imei", "imei2", "mid")
    ]
    unpivoted = reports.withColumns(normalize_imei_order()).unpivot(
        other_columns, ["imei2", "mid"], *key_columns[-2:]
    )
    known_keys = union_all(
        history.select(*PROJECT_KEY, F.lit(kind), kind).toDF(*key_columns)
        for kind, history in (("imei2", imei_history), ("mid", mid_history))
    )
    id_columns = {
        kind: F.when(F.col("kind") == kind, F.col("identity"))
        for kind in ("imei2", "mid")
    }
    return (
        get_first_seen_rows(unpivoted, known_keys, key_columns, REPORT)
        .withColumns(id_columns)
        .drop("kind", "identity")
    )


def with_imei_pair(reports: DataFrame) -> DataFrame:
    """Clean the first IMEI of raw reports and normalize the order of the IMEI pair."""
    return reports.withColumn("imei", apply_format_rule("imei")).withColumns(
        normalize_imei_order()
    )


def extract_observations(delivery: Delivery, *columns: str) -> DataFrame:
    """Select the report key, normalized handset key and raw `columns` from geolocated reports."""
    geolocated = unify_reports(delivery, (*HANDSET_KEY, *columns))
    return with_imei_pair(geolocated).select(*REPORT, *HANDSET_KEY, *columns)


def activations(inputs: Inputs, *columns: str) -> DataFrame:
    """Return new handsets across all delivered days, with `columns` from their first-seen reports."""
    observations = extract_observations(inputs.delivery(), *columns)
    return get_first_seen_rows(
        observations, inputs.history("imei"), HANDSET_KEY, REPORT
    )


def count_imei_pairs(reports: DataFrame) -> DataFrame:
    """Count raw reports per normalized IMEI pair, including how many had the slots swapped."""
    return (
        reports.withColumn("imei", apply_format_rule("imei"))
        .withColumns(
            {"is_swapped": F.col("imei") > F.col("imei2"), **normalize_imei_order()}
        )
        .groupBy("imei", "imei2")
        .agg(
            F.count("*").alias("reports"),
            F.count_if("is_swapped").alias("swapped"),
            earliest_day("pt").alias("first_pt"),
        )
    )


def new_devices_across_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new handsets by IMEI alone, so one reflashed to another project is not counted again."""
    inputs = Inputs(spark, data_dir)
    handsets = get_first_seen_rows(
        extract_observations(inputs.delivery()),
        inputs.history("imei"),
        ["imei2"],
        REPORT,
    )
    return handsets.select("imei2", "pt", *PROJECT_KEY)


def canonical_imei_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IMEI pairs across all dumps, regardless of the reported slot order."""
    return count_imei_pairs(Inputs(spark, data_dir).reports("pt", "imei", "imei2"))
