"""Predict missing test-unit flags and device types using models trained on labelled reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.formats import is_non_empty
from firstlight.functions.identifiers import is_test_report
from firstlight.learning.classifiers import (
    LAST_TRAINING_DAY,
    classify_by_categorical_features,
    score_by_categorical_features,
    encode_categorical_features,
)
from firstlight.model import NUMERIC_DUMPS, REPORT
from firstlight.operators.joins import join_salted
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage

_LAB_FEATURES = (
    "oem",
    "region",
    "feed",
    "networktype",
    "apntype",
    "appversion",
    "is_push",
)
_DEVICE_TYPE_FEATURES = ("resolution", "platform", "sdkversion", "networktype")
_SIM_SLOT_FEATURES = ("has_sim", "has_second_slot")
_DEVICE_TYPE_FEATURE_SETS = (
    (*_DEVICE_TYPE_FEATURES, *_SIM_SLOT_FEATURES),
    ("resolution", "platform", "sdkversion"),
    ("resolution", "platform", *_SIM_SLOT_FEATURES),
    ("resolution", "platform"),
    ("resolution", *_SIM_SLOT_FEATURES),
    ("platform", *_SIM_SLOT_FEATURES),
    ("networktype", *_SIM_SLOT_FEATURES),
)


def score_test_unit_reports(
    reports: DataFrame, last_training_day: str = LAST_TRAINING_DAY
) -> DataFrame:
    """Return the probability that each report after the training period came from a test unit.

    The model uses indicators of lab use, such as no SIM, Wi-Fi and an unreleased build. Its score is
    then averaged with the labels of the same install's training reports, counting as one extra vote.
    """
    features = encode_categorical_features(
        {
            **{name: F.col(name) for name in _LAB_FEATURES},
            "has_sim": is_non_empty("imsi"),
            "has_second_sim": is_non_empty("sim2_imsi"),
            "build_suffix": F.regexp_extract("origin_version", r"(?<=\d)\D*+\z", 0),
            "self_signed": F.col("selfsign"),
        }
    )
    features_df = reports.select(
        *REPORT, "mid", features, is_test_report().alias("label")
    )
    in_training = F.col("pt") <= last_training_day
    training_df = features_df.where(in_training & F.isnotnull("label"))
    inference_df = features_df.where(~in_training).drop("label").distinct()
    scored = cut_lineage(
        score_by_categorical_features(training_df.distinct(), inference_df)
    )
    votes = (
        training_df.drop("traits")
        .where(is_non_empty("mid"))
        .distinct()
        .groupBy("mid")
        .agg(F.count("*").alias("votes"), F.count_if("label").alias("flagged"))
    )
    score = (F.col("score") + F.zeroifnull("flagged")) / (1 + F.zeroifnull("votes"))
    return join_salted(scored, votes, ["mid"], "left").select(
        *REPORT, score.alias("score")
    )


def predict_device_types(
    reports: DataFrame, last_training_day: str = LAST_TRAINING_DAY
) -> DataFrame:
    """Predict the device type of each report after the training period from hardware features."""
    features = encode_categorical_features(
        {
            **{name: F.col(name) for name in _DEVICE_TYPE_FEATURES},
            "has_sim": is_non_empty("imsi"),
            "has_second_slot": is_non_empty("imei2"),
        }
    )
    features_df = reports.select(*REPORT, features, F.col("devicetype").alias("label"))
    in_training = F.col("pt") <= last_training_day
    training_df = features_df.where(in_training & is_non_empty("label")).distinct()
    inference_df = features_df.where(~in_training).drop("label").distinct()
    return classify_by_categorical_features(
        training_df, inference_df, _DEVICE_TYPE_FEATURE_SETS, "predicted_type"
    )


def predict_test_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent reports so that unflagged test units can be excluded from sales figures."""
    feature_columns = (
        *_LAB_FEATURES,
        "imsi",
        "sim2_imsi",
        "origin_version",
        "selfsign",
    )
    columns = (*REPORT, "mid", "istest_device", *feature_columns)
    return score_test_unit_reports(
        Inputs(spark, data_dir).reports(*columns, dumps=NUMERIC_DUMPS)
    )


def impute_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the device type of recent reports so that missing values can be imputed."""
    columns = (*REPORT, "devicetype", "imsi", "imei2", *_DEVICE_TYPE_FEATURES)
    return predict_device_types(
        Inputs(spark, data_dir).reports(*columns, dumps=NUMERIC_DUMPS)
    )
