"""Aggregate daily activation counts by geography and by individual dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.model import DIMENSIONS, PUBLISHED_DIMENSIONS, PUBLISHED_NAMES
from firstlight.operators.ranking import with_share
from firstlight.plans.published import count_new_devices
from firstlight.plans.runs import clean_new_devices
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage

_GEOGRAPHY_COLUMNS = ("continent_en", "country_en", "province_en", "city_en")


def roll_up_by_geography(counts: DataFrame) -> DataFrame:
    """Roll up both measures by city (`level` 4), province, country, continent and overall (0)."""
    geo_columns = [PUBLISHED_NAMES.get(name, name) for name in _GEOGRAPHY_COLUMNS]
    level = len(geo_columns) - F.bit_count(F.grouping_id())
    totals = counts.rollup(*geo_columns).agg(level.alias("level"), *_sum_measures())
    return totals.select("level", *geo_columns, "imei_sum", "mid_sum")


def compute_dimension_shares(counts: DataFrame) -> DataFrame:
    """Sum both measures per dimension value and add each value's share of all new handsets."""
    measures = ["imei_sum", "mid_sum"]
    dimensions = list(PUBLISHED_DIMENSIONS)
    unpivoted = counts.unpivot(measures, dimensions, "dimension", "dimension_value")
    totals = cut_lineage(
        unpivoted.groupBy("dimension", "dimension_value").agg(*_sum_measures())
    )
    return with_share(totals, "imei_sum", ["dimension"], "imei_share")


def activation_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activations across all delivered days by city, province, country and continent."""
    return roll_up_by_geography(
        _counts_by(Inputs(spark, data_dir), *_GEOGRAPHY_COLUMNS)
    )


def activation_dimension_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activations across all delivered days separately for each of the 24 dimensions."""
    return compute_dimension_shares(_counts_by(Inputs(spark, data_dir), *DIMENSIONS))


def _counts_by(inputs: Inputs, *dimensions: str) -> DataFrame:
    counts = count_new_devices(clean_new_devices(inputs, *dimensions), dimensions)
    return counts.withColumnsRenamed(PUBLISHED_NAMES)


def _sum_measures() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in ("imei_sum", "mid_sum")]
