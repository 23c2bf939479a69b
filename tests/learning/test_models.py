"""Tests for the models on held-out days and edge-case rows."""

import numpy as np
import pandas as pd
import pytest

from firstlight.learning import forecast, report_labels, returns, segments
from firstlight.model import DEVICE_KEY, PRODUCT_KEY, REPORT
from firstlight.plans.expected_sql import LOCATED_CTE
from tests.support.compare import run_sql

NUMERIC_REPORTS = "(FROM device_v4 UNION ALL BY NAME FROM device_v5)"
LATER_REPORTS = f"""SELECT DISTINCT pt, feed, id, istest_device, devicetype
    FROM {NUMERIC_REPORTS} WHERE pt > '2017-02-20'"""

pytestmark = pytest.mark.parametrize("inputs", ["awkward_dir", "large_sample_dir"])


@pytest.fixture
def data_dir(request, inputs) -> str:
    return request.getfixturevalue(inputs)


@pytest.fixture
def is_learnable(inputs) -> bool:
    """Return False for the edge-case fleet, which is random, so only the output shape is checked."""
    return inputs != "awkward_dir"


def join_ground_truth(result, ground_truth, join_keys) -> pd.DataFrame:
    joined = result.to_pandas().merge(
        ground_truth.to_pandas(), on=list(join_keys), validate="1:1"
    )
    assert len(joined) == len(result) == len(ground_truth) > 0
    return joined


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (num_positives + 1) / 2) / num_negatives


@pytest.mark.parametrize("job", [report_labels.predict_test_reports])
def test_held_out_test_device_reports_score_higher(
    results, job, inputs, data_dir, is_learnable
):
    scored = join_ground_truth(
        results(job, inputs), run_sql(data_dir, LATER_REPORTS), REPORT
    )
    assert scored.score.between(0, 1).all()
    labelled = scored.dropna(subset="istest_device")
    assert (
        not is_learnable
        or area_under_roc(labelled.score, labelled.istest_device != 0) >= 0.75
    )


@pytest.mark.parametrize("job", [report_labels.impute_device_type])
def test_device_type_accuracy_on_held_out_days(
    results, job, inputs, data_dir, is_learnable
):
    predictions = join_ground_truth(
        results(job, inputs), run_sql(data_dir, LATER_REPORTS), REPORT
    )
    assert (predictions.predicted_type.str.len() > 0).all()
    labelled = predictions[predictions.devicetype.str.len() > 0]
    assert (
        not is_learnable
        or (labelled.predicted_type == labelled.devicetype).mean() >= 0.9
    )


@pytest.mark.parametrize("job", [returns.predict_device_return])
def test_returning_devices_score_higher(results, job, inputs, data_dir, is_learnable):
    ground_truth = run_sql(
        data_dir,
        f"""
        SELECT oem, product, region, operator, mid, min(pt) AS first_pt,
            coalesce(list(DISTINCT pt ORDER BY pt)[2]::DATE - min(pt)::DATE <= 7, false) AS returned
        FROM {NUMERIC_REPORTS} ANTI JOIN (FROM mid_history WHERE pt < '2017-02-07')
            USING (oem, product, region, operator, mid)
        WHERE oem || product || region || operator || mid IS NOT NULL
        GROUP BY ALL HAVING first_pt > '2017-02-13'""",
    )
    scored = join_ground_truth(
        results(job, inputs), ground_truth, (*DEVICE_KEY, "first_pt")
    )
    assert scored.score.between(0, 1).all()
    fully_observed = scored[scored.first_pt <= "2017-02-20"]
    assert (
        not is_learnable
        or area_under_roc(fully_observed.score, fully_observed.returned) >= 0.6
    )


@pytest.mark.parametrize("job", [forecast.forecast_oem_activations])
def test_forecast_beats_seasonal_naive_baseline(
    results, job, inputs, data_dir, is_learnable
):
    ground_truth = run_sql(
        data_dir,
        """
        SELECT oem, day::VARCHAR AS pt, count(*) FILTER (first_day = day) AS happened,
            count(*) FILTER (first_day = day - 7) AS week_before
        FROM (
            SELECT oem, min(pt)::DATE AS first_day,
                DATE '2017-01-31' + unnest(range(7))::INT AS day
            FROM mid_history WHERE oem || product || region || operator || mid IS NOT NULL
            GROUP BY oem, product, region, operator, mid)
        GROUP BY oem, day HAVING min(first_day) <= '2017-01-30'""",
    )
    daily = join_ground_truth(results(job, inputs), ground_truth, ["oem", "pt"])
    assert (
        daily.forecast.between(0, 10**9).all()
        and (daily.actual == daily.happened).all()
    )
    errors = daily[["forecast", "week_before"]].sub(daily.actual, axis=0).abs().sum()
    assert not is_learnable or errors.forecast < errors.week_before


@pytest.mark.parametrize("job", [segments.cluster_product_markets])
def test_products_are_assigned_to_nearest_centroid(results, job, inputs, data_dir):
    counts = run_sql(
        data_dir,
        f"""WITH {LOCATED_CTE}
        SELECT oem, product, country_en, count(DISTINCT mid) AS installs FROM located
        WHERE oem || product || mid || country_en IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    pivoted = counts.pivot(
        index=list(PRODUCT_KEY), columns="country_en", values="installs"
    ).fillna(0)
    result = results(job, inputs).to_pandas().set_index(list(PRODUCT_KEY)).sort_index()
    assert (result.installs == pivoted.sum(axis=1)).all() and set(
        result.cluster
    ) == set(range(8))
    profiles = pivoted.div(result.installs, axis=0)
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster]
    )
    assert (result.distance <= distances.min(axis=1) + 0.001).all()
    assert (result.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
