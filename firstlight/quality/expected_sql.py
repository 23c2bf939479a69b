"""Reference DuckDB queries that define the expected results of the data quality audits in tests."""

from firstlight.plans.expected_sql import (
    CARRIER_CODE,
    CLEAN_IMEI,
    NEW_DEVICES_CTE,
    REPORTS_CTE,
    WHOLE_VALUE_PATTERNS,
)

_DUMPS = ("v3", "v4", "v5", "open")

DICTIONARY_LINE_STATUS = """
WITH lines AS (
    SELECT 'province_names' AS dictionary, line_no, province_zh AS dict_key,
        province_en AS dict_value FROM province_names
    UNION ALL SELECT 'city_names', line_no, city_zh, city_en FROM city_names
    UNION ALL SELECT 'carrier_names', line_no, mcc_mac, operator_en FROM carrier_names),
used AS (
    FROM lines WHERE dict_value IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY dictionary, dict_key))
SELECT lines.*, CASE
    WHEN lines.dict_key IS NULL THEN 'null_key'
    WHEN lines.dict_value IS NULL THEN 'null_value'
    WHEN lines.line_no = used.line_no THEN 'used'
    WHEN lines.dict_value = used.dict_value THEN 'repeat'
    ELSE 'overridden' END AS status
FROM lines LEFT JOIN used USING (dictionary, dict_key)"""

_PLACES_CTE = "places AS (FROM device_geo UNION ALL BY NAME FROM device_open)"

PLACE_NAME_CORRECTIONS = f"""
WITH {_PLACES_CTE},
names AS (
    SELECT 'province' AS level, province_zh AS name_zh, province_en AS old_en,
        (SELECT arg_max(d.province_en, line_no) FROM province_names d
         WHERE d.province_zh = places.province_zh) AS new_en
    FROM places
    UNION ALL
    SELECT 'city', city_zh, ctiy_en,
        (SELECT arg_max(city_en, line_no) FROM city_names d WHERE d.city_zh = places.city_zh)
    FROM places)
SELECT *, count(*) AS corrected_rows FROM names
WHERE new_en IS NOT NULL AND new_en IS DISTINCT FROM old_en GROUP BY ALL"""

LOOKUPS_WITH_CITY_NAMES = """
SELECT pt, protocol, id, city_zh, ctiy_en, city_en
FROM device_geo LEFT JOIN city_names USING (city_zh)"""

UNLISTED_CITIES = f"""
WITH {_PLACES_CTE},
entries AS (SELECT city_zh AS listed, arg_max(city_en, line_no) AS name FROM city_names GROUP BY 1),
gaps AS (
    SELECT city_zh, count(*) AS affected_rows FROM places
    WHERE country_type = 'home' AND city_zh <> '' AND city_zh NOT IN (SELECT listed FROM entries)
    GROUP BY 1)
SELECT city_zh, affected_rows, min(listed) AS suggestion, arg_min(name, listed) AS suggestion_en,
    count(listed) AS candidates
FROM gaps LEFT JOIN entries ON list_bool_or([
    left(city_zh, i) = left(listed, i) AND (
        substr(city_zh, i + 2) IN (substr(listed, i + 1), substr(listed, i + 2))
        OR substr(city_zh, i + 1) = substr(listed, i + 2))
    FOR i IN range(length(listed) + 1)])
GROUP BY ALL"""

_STORED_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{dump}' AS dump, column_name, column_type, filled FROM (DESCRIBE device_{dump})
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM device_{dump}) ON COLUMNS(*)
          INTO NAME column_name VALUE filled) USING (column_name)"""
    for dump in _DUMPS
)

LAYOUT_COMPARISON = f"""
SELECT CASE stored.column_name
        WHEN 'co1' THEN 'sim1_spn' WHEN 'co2' THEN 'sim2_spn' WHEN 'co3' THEN 'sim2_imsi'
        WHEN 'co4' THEN 'imei2' WHEN 'co5' THEN 'esn' WHEN 'co6' THEN 'gcmid'
        WHEN 'co10' THEN 'rebootsign' WHEN 'co11' THEN 'selfsign'
        WHEN 'co12' THEN 'rebootappversion' WHEN 'plat' THEN 'sim1_carrier'
        WHEN 'ctiy_en' THEN 'city_en' ELSE stored.column_name END AS column_name,
    max(filled) FILTER (dump = 'v3') AS v3_filled, max(filled) FILTER (dump = 'v4') AS v4_filled,
    max(filled) FILTER (dump = 'v5') AS v5_filled,
    max(filled) FILTER (dump = 'open') AS open_filled,
    count(*) = 4 AS shared, count(DISTINCT column_type) = 1 AS same_type
FROM ({_STORED_COLUMNS}) stored GROUP BY 1"""

CAST_LOSSES = " UNION ALL ".join(
    f"""
    SELECT 'device_{dump}' AS source, '{column}' AS column_name,
        count(*) - count(raw) AS null_values, count(raw) - count(number) AS failed,
        count(number) AS converted, count(*) FILTER (loss > 0) AS rounded,
        coalesce(max(loss), 0) AS max_error
    FROM (
        SELECT {column} AS raw, try_cast(raw AS {exact_type}) AS number,
            abs(number::{stored_type}::DOUBLE - number) AS loss
        FROM device_{dump})"""
    for dump in _DUMPS
    for column, exact_type, stored_type in (
        ("up_time", "DOUBLE", "FLOAT"),
        ("last_checktime", "DOUBLE", "FLOAT"),
        ("istest_device", "INT", "INT"),
        ("is_push", "INT", "INT"),
    )
)

FEED_VOLUMES = f"""WITH {REPORTS_CTE},
calendar AS (
    SELECT feed, unnest(generate_series(
        (SELECT min(pt)::DATE FROM reports), (SELECT max(pt)::DATE FROM reports), INTERVAL 1 DAY
    ))::DATE::VARCHAR AS pt
    FROM (SELECT DISTINCT feed FROM reports)),
volumes AS (
    SELECT pt, feed, count(id) AS row_count, count(id) - count(DISTINCT id) AS copies
    FROM calendar LEFT JOIN reports USING (pt, feed) GROUP BY ALL)
SELECT *, median(row_count) OVER (
        PARTITION BY feed ORDER BY pt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline,
    CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < baseline / 2 THEN 'low'
        WHEN row_count > baseline * 2 THEN 'high' ELSE 'ok' END AS status
FROM volumes"""

LAG_PROFILE = rf"""WITH {REPORTS_CTE},
lags AS (
    SELECT DISTINCT pt, feed, id,
        CASE WHEN protocol <> 'v3' OR regexp_full_match(raw_up_time, '\d{{1,18}}')
        THEN pt::DATE - DATE '1970-01-01' - floor(raw_up_time::BIGINT / 86400) END AS days
    FROM reports),
classes AS (
    SELECT feed, CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'future'
        WHEN days = 0 THEN 'same_day' WHEN days = 1 THEN 'next_day'
        WHEN days <= 7 THEN 'within_week' ELSE 'older' END AS lag_class, count(*) AS reports
    FROM lags GROUP BY ALL)
SELECT *, reports / sum(reports) OVER (PARTITION BY feed) AS share FROM classes"""

_FIRST_MATCHES = " UNION ALL ".join(rf"""SELECT pt, feed, '{column}', {column},
    regexp_extract({column}, '^({pattern})(?:\r\n|[\n\r\x{{85}}\x{{2028}}\x{{2029}}])?$', 1)
    FROM reports""" for column, pattern in WHOLE_VALUE_PATTERNS.items())

RULE_OUTCOMES = rf"""WITH {REPORTS_CTE},
matches AS (
    SELECT pt, feed, 'resolution' AS column_name, resolution AS whole,
        regexp_extract(resolution, '\d{{3,4}}#\d{{3,4}}') AS part
    FROM reports UNION ALL {_FIRST_MATCHES})
SELECT pt, feed, column_name, count(*) FILTER (whole IS NULL) AS null_values,
    count(*) FILTER (part <> '' AND part = whole) AS kept,
    count(*) FILTER (part <> '' AND part <> whole) AS cut, count(*) FILTER (part = '') AS zeroed
FROM matches GROUP BY ALL"""

CARRIER_SPELLINGS = f"""WITH {REPORTS_CTE}
SELECT brands, {CARRIER_CODE} AS code, reports
FROM (SELECT brands, count(*) AS reports FROM reports GROUP BY 1)"""

IMEI_VERDICTS = rf"""WITH {REPORTS_CTE},
verdicts AS (
    SELECT oem, CASE
        WHEN coalesce(imei, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(imei, '\d{{15}}') THEN 'malformed'
        WHEN imei = repeat(imei[1], 15) THEN 'placeholder'
        WHEN list_sum([CASE WHEN i % 2 = 1 THEN ascii(imei[i]) - 48
            ELSE [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][ascii(imei[i]) - 47] END
            FOR i IN range(1, 16)]) % 10 <> 0 THEN 'bad_check_digit'
        ELSE 'valid' END AS verdict, count(*) AS reports, count(DISTINCT imei) AS imeis
    FROM reports GROUP BY ALL)
SELECT *, reports / sum(reports) OVER (PARTITION BY oem) AS share FROM verdicts"""

_UNLOCATED_CTE = f"""{REPORTS_CTE},
lost AS (
    SELECT DISTINCT pt, feed, id, imei, mid, ip, protocol
    FROM reports ANTI JOIN device_geo USING (protocol, pt, imei, mid, ip)
    WHERE protocol <> 'open')"""

UNLOCATED_REPORTS = f"""WITH {_UNLOCATED_CTE}
SELECT r.pt, r.feed, r.id, r.imei, r.mid, r.ip, CASE
    WHEN r.imei || r.mid || r.ip IS NULL THEN 'null_key'
    WHEN bool_or(g.protocol <> r.protocol AND g.pt = r.pt AND g.ip = r.ip) THEN 'other_protocol'
    WHEN bool_or(g.protocol = r.protocol AND g.pt <> r.pt AND g.ip = r.ip) THEN 'other_day'
    WHEN bool_or(g.protocol = r.protocol AND g.pt = r.pt) THEN 'other_ip'
    ELSE 'no_lookup' END AS reason
FROM lost r LEFT JOIN device_geo g ON g.imei = r.imei AND g.mid = r.mid
GROUP BY r.pt, r.feed, r.id, r.imei, r.mid, r.ip"""

_IP_BLOCK = (
    r"nullif(regexp_extract(ip, '^(\d{1,3}\.\d{1,3}\.\d{1,3})\.\d{1,3}$', 1), '')"
)

CITIES_BY_BLOCK = f"""WITH {_UNLOCATED_CTE},
tally AS (
    SELECT {_IP_BLOCK} AS ip_block, city_zh, count(DISTINCT (pt, protocol, id)) AS votes
    FROM device_geo WHERE city_zh <> '' GROUP BY ALL),
winners AS (
    SELECT *, votes / sum(votes) OVER (PARTITION BY ip_block) AS share FROM tally
    QUALIFY row_number() OVER (PARTITION BY ip_block ORDER BY votes DESC, city_zh) = 1)
FROM (SELECT pt, feed, id, {_IP_BLOCK} AS ip_block FROM lost) LEFT JOIN winners USING (ip_block)"""

PLACES_BY_NEAREST_LOOKUP = f"""WITH {_UNLOCATED_CTE}
SELECT r.pt, r.feed, r.id, (g.pt::DATE - r.pt::DATE)::INT AS day_offset, country_en, province_zh,
    city_zh
FROM lost r LEFT JOIN device_geo g ON g.mid = r.mid AND g.mid <> '' AND country_en IS NOT NULL
    AND abs(g.pt::DATE - r.pt::DATE) <= 3
QUALIFY row_number() OVER (
    PARTITION BY r.pt, r.feed, r.id ORDER BY abs(day_offset), g.pt, g.protocol, g.id) = 1"""

FUNNEL = f"""WITH {NEW_DEVICES_CTE},
day_keys AS (
    SELECT pt, [oem, product, region, operator, imei2] AS identity, count(*) AS n,
        oem || product || region || operator IS NULL AS has_null
    FROM paired GROUP BY ALL),
fates AS (
    SELECT pt, n, CASE WHEN has_null THEN 'null'
        WHEN EXISTS (SELECT 1 FROM imei_history h WHERE h.pt < '2017-02-07'
            AND [oem, product, region, operator, imei2] = k.identity) THEN 'history'
        WHEN pt > min(pt) OVER (PARTITION BY identity) THEN 'earlier' ELSE 'new' END AS fate
    FROM day_keys k)
SELECT pt, raw_reports, coalesce(sum(n), 0)::BIGINT AS located_reports, count(fate) AS day_keys,
    count(*) FILTER (fate = 'history') AS in_history,
    count(*) FILTER (fate = 'earlier') AS seen_earlier,
    count(*) FILTER (fate IN ('new', 'null')) AS new_keys,
    count(*) FILTER (fate = 'null') AS null_keys
FROM (SELECT pt, count(*) AS raw_reports FROM reports GROUP BY 1) LEFT JOIN fates USING (pt)
GROUP BY ALL"""

DIMENSION_CONFLICTS = f"""WITH {NEW_DEVICES_CTE},
same_day AS (
    SELECT *, [oem, product, region, operator, imei2] AS identity FROM paired r
    WHERE EXISTS (SELECT 1 FROM new_handsets n WHERE n.pt = r.pt AND n.imei2 = r.imei2
        AND [n.oem, n.product, n.region, n.operator]
            IS NOT DISTINCT FROM [r.oem, r.product, r.region, r.operator])),
variety AS (
    SELECT pt, identity, dimension, count(DISTINCT [shown]) AS different
    FROM same_day UNPIVOT INCLUDE NULLS (shown FOR dimension IN (origin_version, resolution, brands,
        release, language, sdkversion, sim1_carrier, country_en, province_en, city_en))
    GROUP BY ALL)
SELECT pt, dimension, count(*) AS new_devices, count(*) FILTER (different > 1) AS ambiguous,
    ambiguous / new_devices AS share
FROM variety GROUP BY pt, dimension"""

LOOKUP_LOSSES = f"""WITH {NEW_DEVICES_CTE},
first_reports AS (
    SELECT oem, product, region, operator, greatest({CLEAN_IMEI}, reports.imei2) AS imei2,
        min(pt) AS first_pt
    FROM reports WHERE oem || product || region || operator IS NOT NULL GROUP BY ALL),
delays AS (
    SELECT first_pt, new_handsets.pt::DATE - first_pt::DATE AS days
    FROM first_reports
    ANTI JOIN (FROM imei_history WHERE pt < '2017-02-07')
        USING (oem, product, region, operator, imei2)
    LEFT JOIN new_handsets USING (oem, product, region, operator, imei2))
SELECT first_pt AS pt, count(*) AS new_handsets, count(*) FILTER (days = 0) AS counted_on_time,
    count(*) FILTER (days > 0) AS counted_late, count(*) FILTER (days IS NULL) AS never_counted,
    avg(days) FILTER (days > 0) AS mean_days_late
FROM delays GROUP BY ALL"""


def _history_key_audit_sql(kind: str, id_column: str, new_keys_cte: str) -> str:
    key = f"oem, product, region, operator, {id_column}"
    return f"""
    SELECT '{kind}' AS kind, stray.pt, count(*) AS stray_keys, count(known) AS already_known,
        count(*) FILTER (due = stray.pt) AS confirmed,
        count(*) FILTER (due <> stray.pt) AS misdated,
        count(*) FILTER (known IS NULL AND due IS NULL) AS unfounded
    FROM (SELECT DISTINCT pt, {key} FROM {kind}_history WHERE pt >= '2017-02-07') stray
    LEFT JOIN (SELECT DISTINCT {key}, 1 AS known FROM {kind}_history WHERE pt < '2017-02-07')
        USING ({key})
    LEFT JOIN (SELECT {key}, pt AS due FROM {new_keys_cte}) USING ({key})
    WHERE {key.replace(",", " ||")} IS NOT NULL GROUP BY ALL"""


HISTORY_KEY_AUDIT = f"""WITH {NEW_DEVICES_CTE}
{_history_key_audit_sql("imei", "imei2", "new_handsets")}
UNION ALL {_history_key_audit_sql("mid", "mid", "new_installs")}"""
