"""Tests comparing sketch estimates with exact results, including inputs that exceed sketch capacity."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from firstlight.model import PROJECT_KEY
from firstlight.plans.expected_sql import REPORTS_CTE
from firstlight.sketches import history, installs, traffic
from tests.support.compare import run_sql, sorted_tuples


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return sorted_tuples(run_sql(data_dir, f"WITH {REPORTS_CTE} {query}"))


def test_active_installs_are_within_five_percent(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """
        SELECT oem, days.pt, count(DISTINCT mid) FILTER (r.pt = days.pt),
            count(DISTINCT mid) FILTER (r.pt::DATE > days.pt::DATE - 7), count(DISTINCT mid)
        FROM (SELECT DISTINCT oem, pt FROM reports WHERE mid <> '') days JOIN reports r USING (oem)
        WHERE mid <> '' AND r.pt <= days.pt GROUP BY ALL""",
    )
    estimates = sorted_tuples(installs.approx_active_installs(spark, data_dir))
    for estimate, exact in zip(estimates, expected, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_country_overlaps_are_within_error_bound(spark, data_dir):
    mids = dict(
        run_exact_query(
            data_dir,
            """
        SELECT country_en, list(DISTINCT mid)
        FROM (SELECT country_en, mid FROM device_geo UNION SELECT country_en, mid FROM device_open)
        WHERE mid <> '' AND country_en <> '' GROUP BY ALL""",
        )
    )
    estimates = sorted_tuples(installs.approx_country_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(combinations(mids, 2))
    for a, b, estimate in estimates:
        exact = len(set(mids[a]) & set(mids[b]))
        max_cardinality = max(len(mids[a]), len(mids[b]))
        assert (
            estimate >= 0
            and abs(estimate - exact) <= 0.1 * exact + 0.002 * max_cardinality + 2
        )


def test_country_overlaps_are_accurate_beyond_sketch_capacity(spark):
    id_ranges = {"a": (0, 400_000), "b": (396_000, 800_000), "c": (700_000, 900_000)}
    countries = F.array(
        *(
            F.when(F.col("id").between(*bounds), name)
            for name, bounds in id_ranges.items()
        )
    )
    locations_df = spark.range(900_000).select(
        F.col("id").cast("string").alias("mid"),
        F.explode(countries).alias("country_en"),
    )
    estimates = sorted_tuples(
        installs.estimate_country_overlaps(
            installs.build_country_sketches(locations_df)
        )
    )
    for (_, _, estimate), exact in zip(estimates, (4001, 0, 100_001), strict=True):
        assert abs(estimate - exact) <= 0.1 * exact + 0.002 * 400_000


def test_history_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """
        SELECT DISTINCT oem, product, region, operator, mid, known IS NOT NULL FROM device_reports
        LEFT JOIN (SELECT *, 1 AS known FROM mid_history WHERE pt < '2017-02-07')
        USING (oem, product, region, operator, mid)""",
    )
    estimates = sorted_tuples(history.approx_history_screen(spark, data_dir))
    assert [row[:5] for row in estimates] == [row[:5] for row in expected]
    assert all(estimate[5] for estimate, exact in zip(estimates, expected) if exact[5])
    false_positive_flags = [
        estimate[5] for estimate, exact in zip(estimates, expected) if not exact[5]
    ]
    assert sum(false_positive_flags) <= max(5, 0.01 * len(false_positive_flags))


def test_history_summary_uses_under_three_bytes_per_device(spark, tmp_path):
    project_columns = dict.fromkeys(PROJECT_KEY, F.lit("x"))
    known_devices_df = (
        spark.range(200_000)
        .selectExpr("string(id) AS mid")
        .withColumns(project_columns)
    )
    history.write_history_summary(known_devices_df, str(tmp_path))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 3 * 200_000
    )


def test_all_frequent_imeis_are_found_with_counts_within_error_bound(spark, data_dir):
    exact_counts = dict(
        run_exact_query(data_dir, "SELECT imei, count(imei) FROM reports GROUP BY imei")
    )
    total = sum(exact_counts.values())
    estimates = sorted_tuples(traffic.approx_frequent_imeis(spark, data_dir))
    assert {
        imei for imei in exact_counts if exact_counts[imei] >= 0.002 * total
    } <= dict(estimates).keys()
    for imei, estimate in estimates:
        assert exact_counts[imei] >= 0.001 * total
        assert abs(estimate - exact_counts[imei]) <= max(1, 0.0005 * total)


def test_frequent_imeis_are_accurate_beyond_sketch_capacity(spark):
    imei = F.expr(
        """CASE WHEN id % 500 = 0 THEN 'spread' WHEN id % 1001 = 1 THEN 'too rare'
        WHEN id < 2010 THEN 'in one task' ELSE string(id) END"""
    )
    reports_df = spark.range(1_000_000, numPartitions=7).select(imei.alias("imei"))
    estimates = dict(traffic.find_frequent_imeis(reports_df).collect())
    assert estimates == pytest.approx({"spread": 2000, "in one task": 2002}, abs=500)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        r"""
        SELECT pt, feed, list(delay ORDER BY delay) FROM (
            SELECT DISTINCT pt, feed, id,
                epoch(try_strptime(push_time, '%Y-%m-%d %H:%M:%S'))::BIGINT - up_time AS delay
            FROM (FROM device_v4 UNION ALL BY NAME FROM device_v5)
            WHERE up_time > 0 AND regexp_full_match(push_time, '[\d-]{10} [\d:]{8}'))
        WHERE delay IS NOT NULL GROUP BY ALL""",
    )
    estimates = sorted_tuples(traffic.approx_delivery_delay_quantiles(spark, data_dir))
    for estimate, (day, feed, delays) in zip(estimates, expected, strict=True):
        count = len(delays)
        assert estimate[:3] == (day, feed, count) and list(estimate[3:]) == sorted(
            estimate[3:]
        )
        for value, quantile in zip(estimate[3:], (0.5, 0.9, 0.99)):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == value]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_delay_quantiles_are_accurate_beyond_sketch_capacity(spark):
    reports_df = spark.range(400_000, numPartitions=5).selectExpr(
        "'2017-02-15' AS pt",
        "'v5' AS feed",
        "id",
        "1487160000 - id AS up_time",
        "'2017-02-15 12:00:00' AS push_time",
    )
    quantiles = traffic.estimate_delay_quantiles(reports_df).first()[3:]
    assert quantiles == pytest.approx((200_000, 360_000, 396_000), abs=2000)
