"""Reference DuckDB queries that define the expected results of the reports in tests."""

from firstlight.plans.expected_sql import (
    DAILY_COUNTS_CTE,
    NEW_DEVICES_CTE,
    PROJECT_CODE,
    REPORTS_CTE,
)

_DEVICE = "oem, product, region, operator, mid"
_KNOWN_DEVICES = f"(SELECT DISTINCT {_DEVICE} FROM mid_history WHERE pt < '2017-02-07')"


def _date_series_sql(start: str, end: str) -> str:
    return (
        f"unnest(generate_series(({start})::DATE, ({end})::DATE, INTERVAL 1 DAY))::DATE"
    )


GEOGRAPHY_ROLLUP = f"""WITH {DAILY_COUNTS_CTE}
SELECT (4 - grouping(continent_en) - grouping(country_en) - grouping(province_en)
        - grouping(ctiy_en))::INT AS level,
    continent_en, country_en, province_en, ctiy_en, sum(imei_sum)::BIGINT AS imei_sum,
    sum(mid_sum)::BIGINT AS mid_sum
FROM daily_counts GROUP BY ROLLUP (continent_en, country_en, province_en, ctiy_en)
HAVING count(*) > 0"""

DIMENSION_SHARES = f"""WITH {DAILY_COUNTS_CTE}
SELECT dimension, dimension_value, sum(imei_sum)::BIGINT AS imei_sum,
    sum(mid_sum)::BIGINT AS mid_sum,
    sum(imei_sum) / (SELECT nullif(sum(imei_sum), 0) FROM daily_counts) AS imei_share
FROM daily_counts UNPIVOT INCLUDE NULLS (
    dimension_value FOR dimension IN (COLUMNS(* EXCLUDE (pt, imei_sum, mid_sum, project_code))))
GROUP BY dimension, dimension_value"""

TOP_PRODUCTS = f"""WITH {NEW_DEVICES_CTE}
SELECT country_en,
    row_number() OVER (PARTITION BY country_en ORDER BY count(*) DESC, oem, product)::INT
        AS product_rank,
    oem, product, count(*) AS activations,
    count(*) / sum(count(*)) OVER (PARTITION BY country_en) AS share
FROM new_handsets WHERE country_en || oem || product IS NOT NULL
GROUP BY country_en, oem, product QUALIFY product_rank <= 5"""

MARKET_SPREAD = f"""WITH {NEW_DEVICES_CTE},
counts AS (
    SELECT oem, product, region, operator, country_en, count(*) AS n FROM new_handsets
    WHERE country_en IS NOT NULL GROUP BY ALL)
SELECT oem, product, region, operator, sum(n)::BIGINT AS activations, count(*) AS countries,
    list(country_en ORDER BY n DESC, country_en)[1] AS main_country,
    list(country_en ORDER BY n DESC, country_en)[2] AS second_country,
    activations - max(n) AS outside, outside / activations AS outside_share
FROM counts GROUP BY oem, product, region, operator"""

CARRIER_PAIRS = f"""WITH {NEW_DEVICES_CTE},
pairs AS (
    SELECT sim1_carrier, sim2_carrier, count(*) AS activations FROM new_handsets
    WHERE sim1_carrier <> '' AND sim2_carrier <> '' GROUP BY ALL)
SELECT *, activations / sum(activations) OVER (PARTITION BY sim1_carrier) AS share_of_first,
    activations * sum(activations) OVER () / (sum(activations) OVER (PARTITION BY sim1_carrier)
        * sum(activations) OVER (PARTITION BY sim2_carrier)) AS lift
FROM pairs"""

CARRIER_BALANCE = rf"""WITH {REPORTS_CTE},
devices AS (
    SELECT first(imsi[1:5] ORDER BY pt, feed, id) AS at_start,
        last(imsi[1:5] ORDER BY pt, feed, id) AS at_end
    FROM device_reports WHERE regexp_full_match(imsi, '\d{{15}}') GROUP BY {_DEVICE})
SELECT carrier_code,
    (SELECT arg_max(operator_en, line_no) FROM carrier_names
     WHERE mcc_mac = carrier_code AND operator_en IS NOT NULL) AS carrier_name,
    count(*) FILTER (at_start = at_end) AS kept,
    count(*) FILTER (at_start <> carrier_code) AS gained,
    count(*) FILTER (at_end <> carrier_code) AS lost, gained - lost AS net
FROM (SELECT *, unnest(list_distinct([at_start, at_end])) AS carrier_code FROM devices)
GROUP BY carrier_code"""

INSTALLED_BASE = f"""WITH {NEW_DEVICES_CTE},
noted AS (
    FROM (SELECT pt, oem, product, region, operator, imei2 FROM imei_history WHERE pt < '2017-02-07'
        UNION SELECT pt, oem, product, region, operator, imei2 FROM new_handsets)
    WHERE oem IS NOT NULL),
calendar AS (
    SELECT oem, {_date_series_sql("min(pt)", "SELECT max(pt) FROM noted")} AS d FROM noted GROUP BY oem)
SELECT oem, d::VARCHAR AS pt, count(*) FILTER (noted.pt::DATE = d) AS activations,
    count(*) FILTER (noted.pt::DATE BETWEEN d - 6 AND d) AS last_7_days,
    count(*) FILTER (noted.pt::DATE <= d) AS installed_base
FROM calendar JOIN noted USING (oem) GROUP BY oem, d"""

_FIRST_DAYS_CTE = """first_days AS (
    SELECT oem, min(pt)::DATE AS d FROM imei_history
    WHERE pt < '2017-02-07' AND oem || product || region || operator || imei2 IS NOT NULL
    GROUP BY oem, product, region, operator, imei2)"""

WEEKLY_SHARES = f"""WITH {_FIRST_DAYS_CTE},
weeks AS (
    SELECT date_trunc('week', d)::DATE AS monday, oem, count(*) AS activations,
        count(*) / sum(count(*)) OVER (PARTITION BY monday) AS share
    FROM first_days GROUP BY monday, oem)
SELECT monday::VARCHAR AS week_start, oem, activations, share,
    share - (SELECT sum(CASE WHEN b.oem = w.oem THEN b.share ELSE 0 END) FROM weeks b
             WHERE b.monday = w.monday - 7) AS share_change,
    rank() OVER (PARTITION BY monday ORDER BY activations DESC)::INT AS oem_rank
FROM weeks w"""

SPIKE_DAYS = f"""WITH {_FIRST_DAYS_CTE},
calendar AS (
    SELECT oem, {_date_series_sql("SELECT min(d) FROM first_days", "'2017-02-06'")} AS d
    FROM (SELECT DISTINCT oem FROM first_days)),
daily AS (
    SELECT c.oem, c.d, count(f.d) AS n FROM calendar c LEFT JOIN first_days f USING (oem, d)
    GROUP BY ALL),
recent AS (
    SELECT t.oem, t.d, t.n, b.n AS earlier, median(b.n) OVER (PARTITION BY t.oem, t.d) AS middle
    FROM daily t JOIN daily b ON b.oem = t.oem AND b.d BETWEEN t.d - 15 AND t.d - 1)
SELECT oem, d::VARCHAR AS pt, n AS activations, middle::BIGINT AS baseline,
    median(abs(earlier - middle))::BIGINT AS spread, (n - baseline) / greatest(spread, 1) AS score,
    abs(score) > 6 AS flagged
FROM recent GROUP BY oem, d, n, middle HAVING count(*) = 15"""

DEVICE_ACTIVITY = f"""WITH {REPORTS_CTE},
devices AS (
    SELECT oem, list(DISTINCT pt::DATE) AS days, bool_or(k.mid IS NOT NULL) AS known
    FROM device_reports LEFT JOIN {_KNOWN_DEVICES} k USING ({_DEVICE}) GROUP BY {_DEVICE}),
calendar AS (
    SELECT *, {_date_series_sql("SELECT min(pt) FROM reports", "SELECT max(pt) FROM reports")} AS d
    FROM devices),
states AS (
    SELECT oem, d, list_contains(days, d) AS today,
        list_bool_or([x BETWEEN d - 6 AND d FOR x IN days]) AS this_week,
        list_bool_or([x BETWEEN d - 7 AND d - 1 FOR x IN days]) AS lately,
        list_min(days) = d AND NOT known AS is_new
    FROM calendar)
SELECT oem, d::VARCHAR AS pt, count(*) FILTER (today) AS active,
    count(*) FILTER (this_week) AS active_7_days, count(*) FILTER (is_new) AS first_seen,
    count(*) FILTER (today AND lately) AS continuing, active - first_seen - continuing AS returned
FROM states GROUP BY oem, d"""

RETENTION = f"""WITH {REPORTS_CTE},
devices AS (
    SELECT min(pt) AS cohort_pt, list(pt::DATE) AS days
    FROM device_reports ANTI JOIN {_KNOWN_DEVICES} USING ({_DEVICE}) GROUP BY {_DEVICE})
SELECT cohort_pt, (d - cohort_pt::DATE)::INT AS age_days, count(*) AS cohort_size,
    count(*) FILTER (list_contains(days, d)) AS active,
    count(*) FILTER (list_max(days) >= d) AS surviving, active / cohort_size AS retention
FROM (SELECT *, {_date_series_sql("cohort_pt", "SELECT max(pt) FROM reports")} AS d FROM devices)
GROUP BY cohort_pt, d"""

FEED_SETS = f"""WITH {REPORTS_CTE}
SELECT feeds, count(*) AS mids, sum(n)::BIGINT AS reports
FROM (
    SELECT string_agg(DISTINCT feed, ',' ORDER BY feed) AS feeds,
        count(DISTINCT (pt, feed, id)) AS n
    FROM reports WHERE mid <> '' GROUP BY mid)
GROUP BY feeds"""

FIRMWARE_ADOPTION = f"""WITH {REPORTS_CTE},
held AS (
    FROM (SELECT {_DEVICE}, pt, feed, id, origin_version,
            {_date_series_sql("pt", "SELECT max(pt) FROM reports")} AS d
          FROM device_reports WHERE origin_version <> '')
    QUALIFY row_number() OVER (PARTITION BY {_DEVICE}, d ORDER BY pt DESC, feed DESC, id DESC) = 1)
SELECT d::VARCHAR AS pt, oem, product, origin_version, count(*) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY d, oem, product) AS share
FROM held GROUP BY d, oem, product, origin_version"""

UPGRADE_DISTANCES = f"""WITH RECURSIVE {REPORTS_CTE},
steps AS (
    SELECT oem, product, from_version, origin_version AS to_version,
        count(DISTINCT (region, operator, mid)) AS devices
    FROM (SELECT *, lag(origin_version) OVER (PARTITION BY {_DEVICE} ORDER BY pt, feed, id)
            AS from_version FROM device_reports WHERE origin_version <> '')
    WHERE from_version <> origin_version GROUP BY ALL),
walks AS (
    SELECT oem, product, from_version, to_version, 1 AS hops,
        count(DISTINCT to_version) OVER (PARTITION BY oem, product) AS longest
    FROM steps
    UNION
    SELECT w.oem, w.product, w.from_version, s.to_version, hops + 1, longest
    FROM walks w JOIN steps s
        ON s.oem = w.oem AND s.product = w.product AND s.from_version = w.to_version
    WHERE hops < longest)
SELECT oem, product, from_version, to_version, min(hops) AS hops,
    coalesce(max(devices), 0) AS direct_devices
FROM walks LEFT JOIN steps USING (oem, product, from_version, to_version)
WHERE from_version <> to_version GROUP BY ALL"""

SHARED_IMEIS = rf"""WITH {REPORTS_CTE}
SELECT shown AS imei, count(DISTINCT mid) AS mids,
    count(DISTINCT [oem, product, region, operator]) AS projects, min(pt) AS first_pt,
    max(pt) AS last_pt, rank() OVER (ORDER BY mids DESC) AS clone_rank
FROM (SELECT *, unnest([imei, imei2]) AS shown FROM reports WHERE mid <> '')
WHERE regexp_full_match(shown, '\d{{15}}') GROUP BY shown HAVING mids >= 5"""

INSTALL_CAUSES = rf"""WITH {NEW_DEVICES_CTE},
past AS (
    SELECT pt, [oem, product, region, operator] AS project, imei2 FROM imei_history
    WHERE pt < '2017-02-07'
    UNION SELECT pt, [oem, product, region, operator], imei2 FROM paired),
causes AS (
    SELECT pt, CASE WHEN NOT regexp_full_match(imei2, '\d{{15}}') THEN 'no_imei'
        WHEN EXISTS (SELECT 1 FROM past WHERE past.pt < n.pt AND past.imei2 = n.imei2
            AND project IS NOT DISTINCT FROM [oem, product, region, operator]) THEN 'reset_or_clone'
        WHEN EXISTS (SELECT 1 FROM past WHERE past.pt < n.pt AND past.imei2 = n.imei2)
            THEN 'other_project'
        ELSE 'new_handset' END AS cause
    FROM (SELECT * REPLACE (greatest(imei, imei2) AS imei2) FROM new_installs) n
    WHERE mid IS NOT NULL)
SELECT *, count(*) AS activations FROM causes GROUP BY ALL"""

REFLASH_FLOWS = f"""WITH {REPORTS_CTE},
coded AS (
    SELECT DISTINCT imei, mid, pt, feed, id, {PROJECT_CODE} AS to_project FROM reports
    WHERE imei <> '' AND mid <> '')
SELECT from_project, to_project, count(*) AS moves, count(DISTINCT (imei, mid)) AS handsets,
    min(pt) AS first_pt
FROM (SELECT *, lag(to_project) OVER (PARTITION BY imei, mid ORDER BY pt, feed, id) AS from_project
      FROM coded)
WHERE from_project <> to_project GROUP BY ALL"""

FARM_BURSTS = rf"""
WITH firsts AS (
    SELECT ip, up_time FROM (FROM device_v4 UNION ALL BY NAME FROM device_v5)
    ANTI JOIN {_KNOWN_DEVICES} USING ({_DEVICE})
    WHERE oem || product || region || operator || mid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_DEVICE} ORDER BY pt, feed, id) = 1),
spans AS (
    SELECT *, count(*) OVER (
        PARTITION BY ip ORDER BY up_time::HUGEINT RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n
    FROM firsts WHERE regexp_full_match(ip, '\d{{1,3}}(\.\d{{1,3}}){{3}}') AND up_time > 0)
SELECT ip, max(n) AS peak_devices, first(up_time ORDER BY n DESC, up_time) AS peak_start,
    count(*) AS new_devices
FROM spans GROUP BY ip HAVING peak_devices >= 5"""
