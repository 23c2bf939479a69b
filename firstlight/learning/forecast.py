"""Forecast daily activations per OEM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.days import add_days
from firstlight.functions.clock import to_epoch_day, format_epoch_day, explode_day_range
from firstlight.model import DEVICE_KEY
from firstlight.operators.calendar import fill_missing_days
from firstlight.reports.makers import count_daily_activations
from firstlight.sources.inputs import Inputs

HORIZON_DAYS = 7


def forecast(
    daily_counts: DataFrame,
    last_training_day: str,
    horizon: int = HORIZON_DAYS,
    half_life: float = 10,
) -> DataFrame:
    """Return (`oem`, `day`, `forecast`): the OEM's recent level times the weekday's baseline.

    Weekly seasonality is pooled across OEMs because most are too small to estimate it, and uses the
    median to be robust to holidays. In the level, a day's weight halves every `half_life` days.
    """
    cutoff_day = to_epoch_day(F.lit(last_training_day))
    weekday = (F.col("day") % 7).alias("weekday")
    training_df = fill_missing_days(daily_counts, ["oem"], None, cutoff_day)
    weekday_baselines = F.broadcast(
        training_df.groupBy("day")
        .agg(F.sum("activations").alias("total"))
        .groupBy(weekday)
        .agg((F.median("total") + 1).alias("usual"))
    )
    weight = F.pow(0.5, (cutoff_day - F.col("day")) / half_life)
    level = F.try_divide(
        F.sum(weight * F.col("activations")), F.sum(weight * F.col("usual"))
    )
    return (
        training_df.select("*", weekday)
        .join(weekday_baselines, "weekday")
        .groupBy("oem")
        .agg(level.alias("level"), F.avg("usual").alias("any_day"))
        .withColumn("day", explode_day_range(cutoff_day + 1, cutoff_day + horizon))
        .select("*", weekday)
        .join(weekday_baselines, "weekday", "left")
        .select(
            "oem",
            "day",
            (F.col("level") * F.coalesce("usual", "any_day")).alias("forecast"),
        )
    )


def forecast_oem_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the last week of history, returning forecasts alongside actuals."""
    inputs = Inputs(spark, data_dir)
    daily_counts = count_daily_activations(inputs.history("mid"), DEVICE_KEY)
    predictions = forecast(daily_counts, add_days(inputs.first_day, -1 - HORIZON_DAYS))
    return predictions.join(daily_counts, ["oem", "day"], "left").select(
        "oem",
        format_epoch_day("day").alias("pt"),
        "forecast",
        F.zeroifnull("activations").alias("actual"),
    )
