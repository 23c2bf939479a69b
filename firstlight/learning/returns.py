"""Predict new-device retention to distinguish real sales from one-off activations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.days import add_days
from firstlight.functions.clock import to_epoch_day
from firstlight.functions.formats import is_non_empty
from firstlight.learning.classifiers import (
    LAST_TRAINING_DAY,
    score_by_categorical_features,
    encode_categorical_features,
)
from firstlight.model import DEVICE_KEY, NUMERIC_DUMPS, REPORT
from firstlight.operators.columns import pack_struct
from firstlight.operators.dedup import aggregate_per_key
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage

RETENTION_WINDOW_DAYS = 7

_RAW_FEATURES = ("feed", "devicetype", "networktype", "is_push")
_SIM_FEATURES = ("imsi", "sim2_imsi")


def build_first_day_features(reports: DataFrame, mid_history: DataFrame) -> DataFrame:
    """Return each new device with its first-day features (`traits`) and retention `label`."""
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("pt")
    gap_days = F.lead(to_epoch_day("pt")).over(device_window) - to_epoch_day("pt")
    features = encode_categorical_features(
        {
            **{name: F.col(f"first.{name}") for name in _RAW_FEATURES},
            **{name: is_non_empty(f"first.{name}") for name in _SIM_FEATURES},
            "reports": F.least("reports", F.lit(5)),
        }
    )
    return (
        aggregate_per_key(
            reports.dropna(subset=list(DEVICE_KEY)).distinct(),
            (*DEVICE_KEY, "pt"),
            F.count("*").alias("reports"),
            F.min_by(
                pack_struct((*_RAW_FEATURES, *_SIM_FEATURES)), pack_struct(REPORT)
            ).alias("first"),
        )
        .withColumns(
            {
                "is_first_day": F.lag("pt").over(device_window).isNull(),
                "label": F.coalesce(gap_days <= RETENTION_WINDOW_DAYS, F.lit(False)),
            }
        )
        .where("is_first_day")
        .join(mid_history.select(*DEVICE_KEY).distinct(), list(DEVICE_KEY), "left_anti")
        .select(*DEVICE_KEY, F.col("pt").alias("first_pt"), features, "label")
    )


def score_retention(
    devices: DataFrame, last_training_day: str = LAST_TRAINING_DAY
) -> DataFrame:
    """Train on devices whose retention window ended by `last_training_day` and score the rest."""
    devices = cut_lineage(devices)
    is_window_complete = F.col("first_pt") <= add_days(
        last_training_day, -RETENTION_WINDOW_DAYS
    )
    return score_by_categorical_features(
        devices.where(is_window_complete),
        devices.where(~is_window_complete).drop("label"),
    )


def predict_device_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recently activated device reports again within a week."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.reports(
        *DEVICE_KEY, *REPORT, *_RAW_FEATURES, *_SIM_FEATURES, dumps=NUMERIC_DUMPS
    )
    return score_retention(build_first_day_features(reports, inputs.history("mid")))
