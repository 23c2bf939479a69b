"""Approximate distinct installs from mergeable sketches, per OEM over time and per country pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from firstlight.functions.clock import to_epoch_day
from firstlight.functions.formats import is_non_empty
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import build_schema
from firstlight.storage.day_table import DayTable
from firstlight.storage.scratch import cut_lineage, new_scratch_path

DAILY_SKETCHES_SCHEMA = build_schema("oem", "sketch", "pt", sketch=BinaryType())

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_HLL_BITS = 14

# 2**16 theta sketch entries: about 1 MB at most. An overlap of a fraction f of the larger set
# has a standard error of sqrt(f) / 256 of that set.
_THETA_BITS = 16

# Approximate number of country sketches per block in the pairwise self-join.
_COUNTRIES_PER_BLOCK = 64


def build_daily_sketches(reports: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of install IDs per OEM and day."""
    valid_reports = reports.where(F.isnotnull("oem") & is_non_empty("mid"))
    return valid_reports.groupBy("oem", "pt").agg(
        F.hll_sketch_agg("mid", _HLL_BITS).alias("sketch")
    )


def estimate_distinct_installs(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct installs per OEM."""
    oem_window = Window.partitionBy("oem").orderBy(to_epoch_day("pt"))
    merged_sketch = F.hll_union_agg("sketch")
    return sketches.select(
        "oem",
        "pt",
        F.hll_sketch_estimate("sketch").alias("day_installs"),
        F.hll_sketch_estimate(merged_sketch.over(oem_window.rangeBetween(-6, 0))).alias(
            "week_installs"
        ),
        F.hll_sketch_estimate(merged_sketch.over(oem_window)).alias("total_installs"),
    )


def build_country_sketches(locations: DataFrame) -> DataFrame:
    """Build one theta sketch of install IDs per country. Unlike HLL, it supports intersection."""
    valid_locations = locations.where(is_non_empty("mid") & is_non_empty("country_en"))
    return valid_locations.groupBy("country_en").agg(
        F.theta_sketch_agg("mid", _THETA_BITS).alias("sketch")
    )


def estimate_country_overlaps(
    sketches: DataFrame, block_countries: int = _COUNTRIES_PER_BLOCK
) -> DataFrame:
    """Estimate the number of installs shared by each pair of countries.

    The output needs every pair, and its size depends on the number of countries, not devices.
    The materialized `sketches` are hashed into blocks and each pair of blocks is joined in one
    task, so a sketch is shuffled once per block rather than once per country pair.
    """
    num_blocks = sketches.count() // block_countries + 1
    block_id = F.pmod(F.hash("country_en"), F.lit(num_blocks))
    left_df = sketches.select(
        block_id, F.explode(F.sequence(block_id, F.lit(num_blocks - 1))), "*"
    )
    right_df = sketches.select(F.explode(F.sequence(F.lit(0), block_id)), block_id, "*")
    shared_installs = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        left_df.toDF("low", "high", "a", "sketch_a")
        .join(
            right_df.toDF("low", "high", "b", "sketch_b").hint("merge"), ["low", "high"]
        )
        .where("low < high OR a < b")
        .select(F.least("a", "b"), F.greatest("a", "b"), shared_installs)
        .toDF("country_a", "country_b", "shared_installs")
    )


def approx_active_installs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches for the delivered days, then estimate installs from all stored sketches."""
    table = DayTable(
        spark,
        output_dir or new_scratch_path(spark, "install-sketches"),
        DAILY_SKETCHES_SCHEMA,
    )
    table.write(
        build_daily_sketches(Inputs(spark, data_dir).reports("oem", "pt", "mid"))
    )
    return estimate_distinct_installs(table.read())


def approx_country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the installs seen in both countries of each pair, a sign of travel or resale."""
    locations = Inputs(spark, data_dir).places("mid", "country_en")
    return estimate_country_overlaps(cut_lineage(build_country_sketches(locations)))
