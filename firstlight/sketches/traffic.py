"""Approximate profiling of incoming reports: frequent IMEIs and delivery delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.clock import parse_epoch_seconds
from firstlight.model import NUMERIC_DUMPS, REPORT
from firstlight.operators.frequent import find_frequent_values
from firstlight.sources.inputs import Inputs

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Size of a KLL quantile sketch, for a rank error below 0.1%.
_KLL_SIZE = 4096


def find_frequent_imeis(
    reports: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Find the IMEI values that appear in at least `min_share` of the rows.

    Counts are accurate to within `max_error`, as a fraction of the row count.
    """
    frequent_values = find_frequent_values(reports, F.col("imei"), min_share, max_error)
    return frequent_values.select("value", "rows").toDF("imei", "reports")


def estimate_delay_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from device timestamp to receipt, per day and feed.

    A KLL sketch doesn't interpolate its integer samples, so each quantile is an observed delay.
    """
    delay = F.try_subtract(parse_epoch_seconds("push_time"), "up_time")
    sketches = (
        reports.where(F.col("up_time") > 0)
        .select(*REPORT, delay.alias("delay"))
        .dropna()
        .distinct()
        .groupBy("pt", "feed")
        .agg(
            F.count("*").alias("reports"),
            F.kll_sketch_agg_bigint("delay", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def approx_frequent_imeis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent raw IMEIs in the dumps, to catch new factory defaults early."""
    return find_frequent_imeis(Inputs(spark, data_dir).reports("imei"))


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery delay per day and feed."""
    columns = (*REPORT, "up_time", "push_time")
    return estimate_delay_quantiles(
        Inputs(spark, data_dir).reports(*columns, dumps=NUMERIC_DUMPS)
    )
