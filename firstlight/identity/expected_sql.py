"""DuckDB reference queries that give the expected test results for the exact identity jobs."""

from firstlight.plans.expected_sql import REPORTS_CTE

HANDSETS_SQL = rf"""WITH RECURSIVE {REPORTS_CTE},
links AS (
    FROM (SELECT DISTINCT mid, unnest([imei, imei2]) AS shown FROM reports WHERE mid <> '')
    WHERE regexp_full_match(shown, '\d{{15}}')
    QUALIFY count(*) OVER (PARTITION BY mid) <= 20 AND count(*) OVER (PARTITION BY shown) <= 20),
reach AS (
    SELECT DISTINCT mid, mid AS other FROM reports WHERE mid <> ''
    UNION
    SELECT reach.mid, b.mid FROM reach JOIN links a ON a.mid = other JOIN links b USING (shown))
SELECT reach.mid, min(other) AS handset, count(DISTINCT other) AS handset_mids,
    count(DISTINCT shown) AS handset_imeis
FROM reach LEFT JOIN links ON links.mid = other GROUP BY reach.mid"""

DISTANCES_TO_TEST_UNITS_SQL = """
WITH RECURSIVE reports AS (
    FROM (FROM device_v4 UNION ALL BY NAME FROM device_v5) WHERE mid <> ''),
links AS (
    FROM (
        SELECT mid, ['imei', imei] AS token FROM reports WHERE imei <> ''
        UNION SELECT mid, ['mac', mac] FROM reports WHERE mac <> ''
        UNION SELECT mid, [pt, ip] FROM reports WHERE ip <> '')
    QUALIFY count(*) OVER (PARTITION BY token) <= 20),
reached(mid, hops, nearest_test_mid) USING KEY (mid) AS (
    SELECT DISTINCT mid, 0, mid FROM reports WHERE istest_device <> 0
    UNION ALL
    SELECT b.mid, min(hops) + 1, min(nearest_test_mid)
    FROM reached JOIN links a USING (mid) JOIN links b USING (token)
    WHERE b.mid NOT IN (SELECT mid FROM recurring.reached) GROUP BY b.mid)
FROM reached"""
