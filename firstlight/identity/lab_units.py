"""Find installs that are linked to known test units and may be unflagged test units themselves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.formats import is_non_empty
from firstlight.functions.identifiers import is_test_report
from firstlight.model import NUMERIC_DUMPS
from firstlight.operators.graph import find_nearest_sources
from firstlight.operators.joins import join_salted
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage

# An identifier shared by more installs than this indicates a factory default or a public network,
# and is not used for linking.
MAX_INSTALLS_PER_IDENTIFIER = 20


def find_shared_identifiers(
    reports: DataFrame, max_installs: int = MAX_INSTALLS_PER_IDENTIFIER
) -> DataFrame:
    """Return a (`node`, `token`) row per IMEI, MAC address or same-day IP an install shares."""
    tokens = F.array(
        F.when(is_non_empty("imei"), F.concat(F.lit("imei "), "imei")),
        F.when(is_non_empty("mac"), F.concat(F.lit("mac "), "mac")),
        F.when(is_non_empty("ip"), F.concat_ws(" ", F.lit("ip"), "pt", "ip")),
    )
    links = reports.select(F.col("mid").alias("node"), F.explode(tokens).alias("token"))
    links = cut_lineage(links.dropna().distinct())
    shared_tokens = (
        links.groupBy("token").count().where(F.col("count").between(2, max_installs))
    )
    return join_salted(links, shared_tokens, ["token"], "left_semi")


def compute_distances_to_test_units(reports: DataFrame) -> DataFrame:
    """Return the nearest test unit and hop count for installs reachable via shared identifiers."""
    reports = reports.where(is_non_empty("mid"))
    test_units = reports.where(is_test_report()).select(F.col("mid").alias("node"))
    distances = find_nearest_sources(
        cut_lineage(find_shared_identifiers(reports)), test_units
    )
    return distances.selectExpr("node AS mid", "hops", "source AS nearest_test_mid")


def link_distance_to_test_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop counts from installs to known test units via shared hardware ids or IPs."""
    columns = ("pt", "mid", "imei", "mac", "ip", "istest_device")
    return compute_distances_to_test_units(
        Inputs(spark, data_dir).reports(*columns, dumps=NUMERIC_DUMPS)
    )
