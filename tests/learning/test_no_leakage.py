"""Tests that data from after the training cutoff does not leak into the models."""

import pytest
from pyspark.sql import functions as F

from firstlight.functions.clock import format_epoch_day
from firstlight.learning.forecast import forecast
from firstlight.learning.report_labels import (
    score_test_unit_reports,
    predict_device_types,
)
from firstlight.model import DEVICE_KEY, NUMERIC_DUMPS
from firstlight.operators.columns import union_common_columns
from firstlight.reports.makers import count_daily_activations
from firstlight.sources.inputs import Inputs
from tests.support.compare import sorted_tuples


@pytest.fixture
def reports(spark, awkward_dir):
    return union_common_columns(
        list(Inputs(spark, awkward_dir).dumps(NUMERIC_DUMPS).values())
    )


def last_column(df) -> list:
    return [row[-1] for row in sorted_tuples(df)]


def test_labels_after_cutoff_do_not_affect_scores(reports):
    modified_labels = F.when(F.col("pt") > "2017-02-20", 1).otherwise(
        F.col("istest_device")
    )
    scored = score_test_unit_reports(
        reports.withColumn("istest_device", modified_labels)
    )
    assert last_column(scored) == pytest.approx(
        last_column(score_test_unit_reports(reports))
    )


def test_predicts_only_labels_seen_in_training(reports):
    device_types = F.when(F.col("pt") > "2017-02-20", "watch").otherwise("box")
    assert set(
        last_column(
            predict_device_types(reports.withColumn("devicetype", device_types))
        )
    ) == {"box"}


def test_activations_after_cutoff_do_not_affect_forecast(spark, awkward_dir):
    daily = count_daily_activations(
        Inputs(spark, awkward_dir).history("mid"), DEVICE_KEY
    )
    expected = forecast(
        daily.where(format_epoch_day("day") <= "2017-01-30"), "2017-01-30"
    )
    assert last_column(forecast(daily, "2017-01-30")) == pytest.approx(
        last_column(expected)
    )
