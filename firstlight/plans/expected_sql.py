"""DuckDB reference queries for the expected output of the activation and maintenance jobs.

The queries read each input table through a view of the same name. They share no code with the
jobs and are not optimized for scale; the tests compare their results with the job output. Names
ending in `_CTE` are common table expressions reused by other queries.
"""


def _cleaned(column: str, pattern: str) -> str:
    """Build SQL that returns a fully matching value without one trailing line break, else '0'."""
    line_break = r"(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?"
    return f"coalesce(nullif(regexp_extract({column}, '^({pattern}){line_break}$', 1), ''), '0')"


_PLACE_PATTERN = r"[\w一-龥\p{P}\p{M}\p{Z}$|+=]+"
WHOLE_VALUE_PATTERNS = {
    "imei": "[/0-9a-zA-Z_:-]+",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "mac": "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}",
    "sn": "[A-Za-z0-9]+",
    "province": _PLACE_PATTERN,
    "provincecode": _PLACE_PATTERN,
    "city": _PLACE_PATTERN,
    "citycode": _PLACE_PATTERN,
    "language": "[A-Za-z]{2}_[A-Za-z]{2}",
    "sdkversion": r"\d{1,2}",
    "imsi": r"\d+",
}

CLEAN_IMEI = _cleaned("imei", WHOLE_VALUE_PATTERNS["imei"])

CARRIER_CODE = r"""(
    SELECT CASE
        WHEN name = '中国电信' THEN '46005'
        WHEN name = '中国移动' THEN '46007'
        WHEN name = '中国联通' THEN '46001'
        WHEN name = '未知' THEN 'unknown'
        WHEN name <> '' THEN '0'
        WHEN regexp_full_match(line, '\d{8,}') THEN line[1:5]
        WHEN regexp_full_match(line, '[\w+.-]+') THEN line
        ELSE '0' END
    FROM (SELECT
        regexp_replace(brands, '(\r\n|[\n\r\x{85}\x{2028}\x{2029}])$', '') AS line,
        regexp_extract(brands, '中国电信|中国移动|中国联通|未知|蜗牛移动|优友|'
            || '京东通信|红豆电信|中麦通信|迪加通信|阿里通信') AS name))"""

_COMMON_DUMP_COLUMNS = """feed, id, pt, imei, mid, ip, mac, sn, imsi, oem, product, region, operator,
        origin_version, resolution, brands, release, language, appversion, sdkversion,
        plat AS sim1_carrier, platform, devicetype, data_version, apntype, networktype,
        devicesinfoext, secondoperator, maingid, secondgid, province, provincecode, city, citycode,
        co7, co8, co9, up_time::VARCHAR AS raw_up_time,
        try_cast(up_time AS DOUBLE)::FLOAT AS up_time,
        try_cast(last_checktime AS DOUBLE)::FLOAT AS last_checktime,
        try_cast(istest_device AS INT) AS istest_device, try_cast(is_push AS INT) AS is_push"""

_LOCATION_COLUMNS = """continent_en, continent_zh, country_en, country_zh, province_en, province_zh,
        ctiy_en AS city_en, city_zh, country_type"""

REPORTS_CTE = f"""
open_reports AS (
    SELECT 'open' AS protocol, {_COMMON_DUMP_COLUMNS}, sim1_spn, sim2_spn, sim2_imsi, imei2, esn,
        gcmid, co10 AS rebootsign, co11 AS selfsign, co12 AS rebootappversion,
        strftime(push_time, '%Y-%m-%d %H:%M:%S') AS push_time, {_LOCATION_COLUMNS}
    FROM device_open),
reports AS (
    SELECT * EXCLUDE (continent_en, continent_zh, country_en, country_zh, province_en,
        province_zh, city_en, city_zh, country_type)
    FROM open_reports
    UNION ALL
    SELECT 'v3', {_COMMON_DUMP_COLUMNS}, co1, co2, co3, co4, co5, co6, co10, co11, co12, push_time
    FROM device_v3
    UNION ALL
    SELECT 'v4', {_COMMON_DUMP_COLUMNS}, co1, co2, co3, co4, co5, co6, co10, co11, co12, push_time
    FROM device_v4
    UNION ALL
    SELECT 'v5', {_COMMON_DUMP_COLUMNS}, co1, co2, co3, co4, co5, co6,
        rebootsign, selfsign, rebootappversion, push_time
    FROM device_v5),
device_reports AS (
    SELECT DISTINCT * FROM reports WHERE oem || product || region || operator || mid IS NOT NULL)"""

LOCATED_CTE = f"""{REPORTS_CTE},
first_lookups AS (
    SELECT protocol, pt, imei, mid, ip, {_LOCATION_COLUMNS} FROM device_geo
    QUALIFY row_number() OVER (PARTITION BY protocol, pt, imei, mid, ip ORDER BY id) = 1),
located AS (
    SELECT * FROM reports JOIN first_lookups USING (protocol, pt, imei, mid, ip)
    UNION ALL BY NAME
    SELECT * FROM open_reports)"""

_CLEANED_COLUMNS = ",\n".join(
    f"{_cleaned(column, pattern)} AS {column}"
    for column, pattern in WHOLE_VALUE_PATTERNS.items()
)

DETAIL_CTE = rf"""{LOCATED_CTE},
detail AS (
    SELECT r.* REPLACE (
        coalesce((SELECT arg_max(d.province_en, line_no) FROM province_names d
                  WHERE d.province_zh = r.province_zh), r.province_en) AS province_en,
        coalesce((SELECT arg_max(d.city_en, line_no) FROM city_names d
                  WHERE d.city_zh = r.city_zh), r.city_en) AS city_en,
        coalesce((SELECT arg_max(operator_en, line_no) FROM carrier_names
                  WHERE mcc_mac = r.brands AND operator_en IS NOT NULL), sim1_carrier)
            AS sim1_carrier,
        {CARRIER_CODE} AS brands,
        coalesce(nullif(regexp_extract(resolution, '\d{{3,4}}#\d{{3,4}}'), ''), '0') AS resolution,
        {_CLEANED_COLUMNS}),
        (SELECT arg_max_null(operator_en, line_no) FROM carrier_names
         WHERE mcc_mac = r.secondoperator) AS sim2_carrier
    FROM located r)"""


def _first_seen_reports_sql(
    source_table: str, history_table: str, id_column: str
) -> str:
    """Build SQL for each key's first report per day, excluding keys from earlier days or history."""
    key_columns = f"oem, product, region, operator, {id_column}"
    join_condition = " AND ".join(
        f"past.{name} = today.{name}" for name in key_columns.split(", ")
    )
    return f"""
    SELECT * FROM (
        SELECT * FROM {source_table}
        QUALIFY row_number() OVER (PARTITION BY pt, {key_columns} ORDER BY feed, id) = 1) today
    WHERE NOT EXISTS (
        SELECT 1 FROM (
            SELECT pt, {key_columns} FROM {source_table}
            UNION SELECT pt, {key_columns} FROM {history_table} WHERE pt < '2017-02-07') past
        WHERE past.pt < today.pt AND {join_condition})"""


NEW_DEVICES_CTE = f"""{DETAIL_CTE},
paired AS (
    SELECT * REPLACE (least(imei, imei2) AS imei, greatest(imei, imei2) AS imei2) FROM detail),
new_handsets AS ({_first_seen_reports_sql("paired", "imei_history", "imei2")}),
new_installs AS ({_first_seen_reports_sql("detail", "mid_history", "mid")})"""

_RESULT_KEY = """pt, oem, product, region, operator, origin_version, resolution, brands, release,
        language, appversion AS app_version, sdkversion AS sdk_version,
        sim1_carrier AS operator_name, platform AS phone_platform, devicetype AS device_type,
        continent_en, continent_zh, country_en, country_zh, province_en, province_zh,
        city_en AS ctiy_en, city_zh, country_type, data_version"""

PROJECT_CODE = """concat_ws('_', coalesce(oem, 'null'), coalesce(product, 'null'),
    coalesce(region, 'null'), coalesce(operator, 'null'))"""

DAILY_COUNTS_CTE = f"""{NEW_DEVICES_CTE},
by_imei AS (SELECT {_RESULT_KEY}, count(*) AS imei_sum FROM new_handsets GROUP BY ALL),
by_mid AS (SELECT {_RESULT_KEY}, count(mid) AS mid_sum FROM new_installs GROUP BY ALL),
daily_counts AS (
    SELECT * EXCLUDE (imei_sum, mid_sum), coalesce(sum(imei_sum), 0)::BIGINT AS imei_sum,
        coalesce(sum(mid_sum), 0)::BIGINT AS mid_sum, {PROJECT_CODE} AS project_code
    FROM (FROM by_imei UNION ALL BY NAME FROM by_mid) GROUP BY ALL)"""

UNIFIED_COLUMNS = """pt, imei, imei2, mid, ip, mac, sn, imsi, oem, product, region, operator,
    origin_version, resolution, brands, release, language, appversion, sdkversion, sim1_carrier,
    platform, devicetype, data_version, apntype, networktype, devicesinfoext, secondoperator,
    maingid, secondgid, province, provincecode, city, citycode, sim1_spn, sim2_spn, sim2_imsi, esn,
    gcmid, co7, co8, co9, rebootsign, selfsign, rebootappversion, up_time, last_checktime,
    istest_device, is_push, push_time, continent_en, continent_zh, country_en, country_zh,
    province_en, province_zh, city_en, city_zh, country_type"""

UNIFIED_REPORTS = f"WITH {LOCATED_CTE} SELECT {UNIFIED_COLUMNS} FROM located"

CLEAN_DETAIL = f"WITH {DETAIL_CTE} SELECT {UNIFIED_COLUMNS}, sim2_carrier FROM detail"

_FIRST_IP = "coalesce(nullif(regexp_extract(ip, '^[^,:]+'), ''), '0')"

SALVAGED_FIELDS = rf"""WITH {REPORTS_CTE}
SELECT pt, feed, id, m AS mid, i2 AS imei2, a AS ip, r AS release, n AS networktype,
    (m IS DISTINCT FROM raw.mid)::INT + (i2 IS DISTINCT FROM raw.imei2)::INT
    + (a IS DISTINCT FROM raw.ip)::INT + (r IS DISTINCT FROM raw.release)::INT
    + (n IS DISTINCT FROM raw.networktype)::INT AS changed
FROM (
    SELECT *, coalesce(nullif(regexp_extract(mid, '[0-9A-Fa-f]{{16}}'), ''), '0') AS m,
        {_cleaned("imei2", "[0-9]{15}")} AS i2,
        {_cleaned(_FIRST_IP, WHOLE_VALUE_PATTERNS["ip"])} AS a,
        coalesce(nullif(regexp_extract(release, '\d+(\.\d+)*'), ''), '0') AS r,
        coalesce(regexp_extract(networktype, '^[0-9A-Z]*'), '0') AS n
    FROM reports) raw"""

UNIQUE_LOOKUPS = f"""
SELECT pt, protocol, imei, mid, ip, count(*) OVER address AS lookups,
    count(DISTINCT [continent_en, continent_zh, country_en, country_zh, province_en, province_zh,
        ctiy_en, city_zh, country_type]) OVER address AS locations,
    {_LOCATION_COLUMNS}
FROM device_geo
WINDOW address AS (PARTITION BY pt, protocol, imei, mid, ip)
QUALIFY row_number() OVER (address ORDER BY id) = 1"""

NEW_IMEI_KEYS = f"""WITH {NEW_DEVICES_CTE}
SELECT pt, oem, product, region, operator, imei, imei2 FROM new_handsets"""

NEW_MID_KEYS = f"""WITH {NEW_DEVICES_CTE}
SELECT pt, oem, product, region, operator, mid FROM new_installs"""

NEW_IMEIS_OF_ANY_PROJECT = f"""WITH {NEW_DEVICES_CTE}
SELECT imei2, pt, oem, product, region, operator
FROM paired ANTI JOIN (SELECT imei2 FROM imei_history WHERE pt < '2017-02-07') USING (imei2)
QUALIFY row_number() OVER (PARTITION BY imei2 ORDER BY pt, feed, id) = 1"""

IMEI_PAIRS = f"""WITH {REPORTS_CTE},
slots AS (
    SELECT pt, {CLEAN_IMEI} AS one, coalesce(imei2, one) AS two FROM reports)
SELECT least(one, two) AS imei, greatest(one, two) AS imei2, count(*) AS reports,
    count(*) FILTER (one > two) AS swapped, min(pt) AS first_pt
FROM slots GROUP BY ALL"""

DAILY_COUNTS = f"WITH {DAILY_COUNTS_CTE} FROM daily_counts"

FIRST_DAY_COUNTS = f"{DAILY_COUNTS} WHERE pt = '2017-02-07'"

PAIRED_COUNTS = f"""WITH {DAILY_COUNTS_CTE}
SELECT *, {PROJECT_CODE} AS project_code FROM by_imei NATURAL FULL JOIN by_mid"""

DAILY_RECONCILIATION = f"""WITH {NEW_DEVICES_CTE},
totals AS (
    SELECT pt, (SELECT count(*) FROM new_handsets n WHERE n.pt = days.pt) AS new_total,
        (SELECT coalesce(sum(imei_sum), 0)::BIGINT FROM legacy_daily o WHERE o.pt = days.pt)
            AS old_total
    FROM (SELECT DISTINCT pt FROM reports) days)
SELECT *, new_total - old_total AS diff, diff / nullif(old_total, 0) AS diff_ratio,
    diff <= 800 AS within_limit
FROM totals"""

PROJECT_RECONCILIATION = f"""WITH {NEW_DEVICES_CTE},
ours AS (
    SELECT pt, [oem, product, region, operator] AS project, count(*) AS n
    FROM new_handsets GROUP BY ALL),
theirs AS (
    SELECT pt, [oem, product, region, operator] AS project, coalesce(sum(imei_sum), 0)::BIGINT AS n
    FROM legacy_daily WHERE pt IN (SELECT pt FROM reports) GROUP BY ALL),
compared AS (
    SELECT pt, project[1] AS oem, project[2] AS product, project[3] AS region,
        project[4] AS operator, coalesce(ours.n, 0) AS new_count,
        coalesce(theirs.n, 0) AS old_count, new_count - old_count AS diff,
        CASE WHEN theirs.n IS NULL THEN 'new_only' WHEN ours.n IS NULL THEN 'old_only'
            ELSE 'both' END AS side
    FROM ours FULL JOIN theirs USING (pt, project))
SELECT *, rank() OVER (PARTITION BY pt ORDER BY abs(diff) DESC)::INT AS gap_rank FROM compared"""

COMPACT_HISTORIES = """
SELECT kind, oem, product, region, operator, device_key, min(pt) AS first_pt, max(pt) AS last_pt,
    count(DISTINCT pt) AS days_noted, count(*) AS entries
FROM (
    SELECT 'imei' AS kind, oem, product, region, operator, imei2 AS device_key, pt FROM imei_history
    UNION ALL SELECT 'mid', oem, product, region, operator, mid, pt FROM mid_history)
WHERE pt < '2017-02-07' AND oem || product || region || operator || device_key IS NOT NULL
GROUP BY ALL"""

HISTORY_WITHOUT_TEST_DEVICES = """
SELECT oem, product, region, operator, mid, pt FROM mid_history
ANTI JOIN (
    SELECT oem, product, region, operator, mid
    FROM (FROM device_v4 UNION ALL BY NAME FROM device_v5) WHERE istest_device <> 0
) USING (oem, product, region, operator, mid)"""

FIRMWARE_PERIODS = f"""WITH {REPORTS_CTE},
days AS (
    SELECT * FROM device_reports WHERE origin_version <> ''
    QUALIFY row_number() OVER (
        PARTITION BY oem, product, region, operator, mid, pt ORDER BY feed DESC, id DESC) = 1),
changes AS (
    SELECT *, lag(origin_version) OVER (
        PARTITION BY oem, product, region, operator, mid ORDER BY pt) AS previous_version
    FROM days QUALIFY previous_version IS DISTINCT FROM origin_version)
SELECT oem, product, region, operator, mid, pt AS valid_from,
    lead(pt) OVER (PARTITION BY oem, product, region, operator, mid ORDER BY pt) AS valid_to,
    origin_version, previous_version
FROM changes"""
