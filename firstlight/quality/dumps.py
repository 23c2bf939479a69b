"""Audits of the raw dumps: schemas, data types, volumes and timeliness."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from firstlight.functions.arrays import array_median
from firstlight.functions.casts import NUMERIC_TYPES, to_number
from firstlight.functions.clock import (
    DAY_SECONDS,
    to_epoch_day,
    format_epoch_day,
    count_whole_periods,
)
from firstlight.functions.formats import extract_first_match
from firstlight.model import DUMPS, REPORT, STANDARD_NAMES
from firstlight.operators.calendar import get_day_bounds, fill_missing_days
from firstlight.operators.columns import union_all
from firstlight.session import run_concurrently
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import dump_table

BASELINE_DAYS = 7


def compare_schemas(dumps: Mapping[str, DataFrame]) -> DataFrame:
    """Report each column's non-null count per dump, presence in all dumps and type consistency."""
    column_stats = union_all(
        _count_populated_values(df).withColumn("dump", F.lit(dump))
        for dump, df in dumps.items()
    )
    return column_stats.groupBy("column_name").agg(
        *(
            F.max(F.when(F.col("dump") == dump, F.col("filled"))).alias(
                f"{dump}_filled"
            )
            for dump in dumps
        ),
        (F.count("*") == len(dumps)).alias("shared"),
        (F.min("type") == F.max("type")).alias("same_type"),
    )


def _count_populated_values(df: DataFrame) -> DataFrame:
    names, types = zip(*df.dtypes)
    aliases = [f"c{position}" for position in range(len(names))]
    count_exprs = ", ".join(f"count({position})" for position in aliases)
    column_stats = F.arrays_zip(F.lit(list(names)), F.lit(list(types)), "counts")
    return (
        df.toDF(*aliases)
        .selectExpr(f"array({count_exprs}) AS counts")
        .select(F.inline(column_stats).alias("column_name", "type", "filled"))
    )


def audit_casts(dump: DataFrame) -> DataFrame:
    """Count null, failed, converted and rounded values when casting a dump's numeric columns."""
    audits = [
        _cast_audit(dump.schema[name], target_type)
        for name, target_type in NUMERIC_TYPES.items()
    ]
    return dump.agg(F.array(*audits).alias("audits")).select(F.inline("audits"))


def _cast_audit(field: StructField, target_type: str) -> Column:
    raw = F.col(field.name)
    converted = to_number(field, target_type)
    # Compare integers as bigint, because a double can't represent all of them exactly.
    error = F.coalesce(
        F.try_subtract(converted.try_cast("bigint"), to_number(field, "bigint")).cast(
            "double"
        ),
        converted.cast("double") - to_number(field, "double"),
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count_if(raw.isNull()).alias("null_values"),
        (F.count(raw) - F.count(converted)).alias("failed"),
        F.count(converted).alias("converted"),
        F.count_if(error != 0).alias("rounded"),
        F.coalesce(F.max(F.abs(error)), F.lit(0.0)).alias("max_error"),
    )


def check_feed_volumes(reports: DataFrame) -> DataFrame:
    """Compare each feed's row count per calendar day with the median of the preceding week."""
    volumes = (
        reports.groupBy(*REPORT)
        .count()
        .groupBy("feed", to_epoch_day("pt").alias("day"))
        .agg(
            F.sum("count").alias("row_count"), F.sum(F.col("count") - 1).alias("copies")
        )
    )
    baseline_window = (
        Window.partitionBy("feed").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("ok")
    )
    return (
        fill_missing_days(
            volumes, ["feed"], *get_day_bounds(reports, to_epoch_day("pt"))
        )
        .withColumn("recent", F.collect_list(row_count).over(baseline_window))
        .withColumns(
            {"pt": format_epoch_day("day"), "baseline": array_median("recent")}
        )
        .select("pt", "feed", row_count, "copies", baseline, status.alias("status"))
    )


def with_lag(dump: DataFrame) -> DataFrame:
    """Return each report's key and `lag`, the days from its device event time to its delivery."""
    event_time = F.col("up_time")
    if isinstance(dump.schema["up_time"].dataType, StringType):
        event_time = extract_first_match("up_time", r"\A\d{1,18}\z").cast("bigint")
    return dump.select(
        *REPORT,
        (to_epoch_day("pt") - count_whole_periods(event_time, DAY_SECONDS)).alias(
            "lag"
        ),
    )


def compute_lag_profile(report_lags: DataFrame) -> DataFrame:
    """Compute the count and share of each feed's distinct reports per lag bucket."""
    lag = F.col("lag")
    lag_class = (
        F.when(lag.isNull(), "unknown")
        .when(lag < 0, "future")
        .when(lag == 0, "same_day")
        .when(lag == 1, "next_day")
        .when(lag <= 7, "within_week")
        .otherwise("older")
    )
    feed_window = Window.partitionBy(
        "feed"
    )  # At most six rows per feed, one per lag bucket.
    return (
        report_lags.distinct()
        .groupBy("feed", lag_class.alias("lag_class"))
        .agg(F.count("*").alias("reports"))
        .withColumn("share", F.col("reports") / F.sum("reports").over(feed_window))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns each dump's files contain and populate, and which a union would drop."""
    inputs = Inputs(spark, data_dir)
    raw_dumps = run_concurrently(
        spark, *(partial(inputs.as_stored, dump_table(dump)) for dump in DUMPS)
    )
    return compare_schemas(
        {
            dump: df.withColumnsRenamed(STANDARD_NAMES)
            for dump, df in zip(DUMPS, raw_dumps)
        }
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed casts and seconds of precision lost to 32-bit floats, per dump and column."""
    return union_all(
        audit_casts(df).select(F.lit(dump_table(dump)).alias("source"), "*")
        for dump, df in Inputs(spark, data_dir).dumps().items()
    )


def dump_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feeds whose daily dump is missing or has an unusually low or high row count."""
    return check_feed_volumes(Inputs(spark, data_dir).reports(*REPORT))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between device event time and delivery day for each feed."""
    return compute_lag_profile(
        union_all(map(with_lag, Inputs(spark, data_dir).dumps().values()))
    )
