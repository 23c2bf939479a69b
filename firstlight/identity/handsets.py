"""Group install ids into physical handsets by their shared IMEIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.formats import is_fifteen_digits, is_non_empty
from firstlight.operators.graph import connected_components, drop_hub_links
from firstlight.operators.joins import join_many_to_one
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage

# An IMEI or install id with more links than this is a factory default or a clone, so it cannot
# identify the handset that sent a report.
MAX_LINKS = 20


def extract_reported_imeis(reports: DataFrame) -> DataFrame:
    """Explode both IMEI slots into `imei`, keeping rows with an install id and a 15-digit IMEI."""
    exploded = reports.where(is_non_empty("mid")).withColumn(
        "imei", F.explode(F.array("imei", "imei2"))
    )
    return exploded.drop("imei2").where(is_fifteen_digits("imei"))


def with_handset(installs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `handset`, the smallest mid in each install's connected component of `edges`.

    Expects one row per `mid` in `installs`.
    """
    components = connected_components(edges).toDF("mid", "handset")
    return installs.join(components, "mid", "left").withColumn(
        "handset", F.coalesce("handset", "mid")
    )


def resolve_handsets(reports: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Return each install's `handset` along with that handset's install and IMEI counts."""
    identities = reports.select("mid", "imei", "imei2").where(is_non_empty("mid"))
    links = cut_lineage(extract_reported_imeis(identities).distinct())
    links = drop_hub_links(links, [["mid"], ["imei"]], max_links)
    # Represent each IMEI by its smallest install id, which leaves most handsets with no edges.
    anchors = links.groupBy("imei").agg(F.min("mid").alias("anchor"))
    edges = links.join(anchors, "imei").select("mid", "anchor")
    installs = (
        identities.select("mid", F.lit(0).alias("imeis"))
        .union(anchors.select("anchor", F.lit(1)))
        .groupBy("mid")
        .agg(F.sum("imeis").alias("imeis"))
    )
    resolved_installs = cut_lineage(with_handset(installs, edges))
    handset_counts = resolved_installs.groupBy("handset").agg(
        F.count("*").alias("handset_mids"), F.sum("imeis").alias("handset_imeis")
    )
    return join_many_to_one(resolved_installs, handset_counts, ["handset"]).select(
        "mid", *handset_counts.columns
    )


def resolve_handset_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each install to a physical handset across resets, repairs and swapped SIM slots."""
    return resolve_handsets(Inputs(spark, data_dir).reports("mid", "imei", "imei2"))
