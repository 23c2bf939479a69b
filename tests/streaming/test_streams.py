"""Test each streaming job against plain Python or the batch SQL, restarting it for each delivery."""

import random
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firstlight.model import ADDRESS_KEY, DEVICE_KEY, FEEDS, NUMERIC_DUMPS, REPORT
from firstlight.plans.expected_sql import DAILY_COUNTS_CTE, DETAIL_CTE, UNIFIED_COLUMNS
from firstlight.sources.inputs import Inputs, StreamedInputs
from firstlight.sources.schemas import SCHEMAS, dump_table
from firstlight.streaming.activations import (
    DailyActivationTotals,
    NewDeviceAnnouncements,
)
from firstlight.streaming.base import StreamingJob
from firstlight.streaming.detail import CleanOpenReports, LocatedReports
from firstlight.streaming.devices import CloneAlerts, LatestDeviceState
from firstlight.streaming.lateness import LateDumpError
from firstlight.streaming.traffic import HourlyReportCounts, ReportSessions
from tests.support.compare import assert_matches_sql, sorted_tuples
from tests.support.tables import (
    make_arrow_table,
    group_by_key,
    midnight_timestamp,
    report,
    values_of,
)

TABLE_BY_FEED = {None: "device_geo"} | {
    feed: dump_table(dump) for dump, feeds in FEEDS.items() for feed in feeds
}


@pytest.fixture
def deliver(spark, tmp_path, awkward_dir) -> Callable:
    """Write each delivery to the landing directory and run the job from its checkpoint."""
    landing = StreamedInputs(spark, str(tmp_path))
    inputs = Inputs(spark, awkward_dir)

    def run(job: StreamingJob, *deliveries: list[dict]) -> None:
        for rows in deliveries:
            for name in set(TABLE_BY_FEED.values()):
                table_dir = Path(landing.path(name))
                table_dir.mkdir(exist_ok=True)
                if table_rows := [
                    row for row in rows if TABLE_BY_FEED[row.get("feed")] == name
                ]:
                    file_index = len(list(table_dir.iterdir()))
                    pq.write_table(
                        make_arrow_table(name, table_rows),
                        table_dir / f"{file_index}.parquet",
                    )
            job.follow(landing, inputs).awaitTermination()

    return run


@pytest.fixture
def deliver_with_crash(deliver) -> Callable:
    """Deliver rows in three parts, deleting the second part's last commit to force a replay."""

    def run(job: StreamingJob, rows: list[dict]) -> None:
        chunk_size = len(rows) // 3
        commits_dir = Path(job.checkpoint_path, "commits")
        deliver(job, rows[:chunk_size], rows[chunk_size:-chunk_size])
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()
        deliver(job, [], rows[-chunk_size:])

    return run


def shuffled(rows: list[dict]) -> list[dict]:
    return random.Random(0).sample(rows, len(rows))


def by_day(rows: list[dict]) -> list[dict]:
    return sorted(shuffled(rows), key=lambda row: row["pt"])


def get_plausible_reports(fleet) -> list[dict]:
    deduplicated = (
        group[0]
        for group in group_by_key(fleet.reports(NUMERIC_DUMPS), REPORT).values()
    )
    return [
        row
        for row in deduplicated
        if row["up_time"] is not None
        and -7 * 86400 <= row["up_time"] - midnight_timestamp(row["pt"]) < 86400
    ]


def test_each_new_device_is_announced_once(
    spark, deliver_with_crash, fleet, awkward_dir
):
    job = NewDeviceAnnouncements(spark)
    history_df = Inputs(spark, awkward_dir).history("mid")
    deliver_with_crash(job, shuffled(fleet.reports()))
    announced = sorted_tuples(job.read())
    new_keys = group_by_key(fleet.reports(), DEVICE_KEY).keys() - set(
        history_df.select(*DEVICE_KEY).collect()
    )
    assert [row[:5] for row in announced] == sorted(new_keys)
    assert set(announced) <= group_by_key(fleet.reports(), job.INPUT).keys()


@pytest.mark.parametrize("arrange", [by_day, shuffled])
def test_streaming_totals_match_batch_counts(
    spark, deliver_with_crash, fleet, awkward_dir, arrange
):
    job = DailyActivationTotals(spark)
    deliver_with_crash(job, arrange(fleet.reports()))
    totals_sql = f"""WITH {DAILY_COUNTS_CTE} SELECT pt, oem, product, region, operator,
        sum(imei_sum)::BIGINT AS imei_sum, sum(mid_sum)::BIGINT AS mid_sum
        FROM daily_counts GROUP BY ALL"""
    assert_matches_sql(job.read(), awkward_dir, totals_sql)


def test_streaming_totals_use_lookups_added_after_query_start(spark, tmp_path):
    def write_landing_file(name: str, file_index: int, rows: list[dict]) -> None:
        table_dir = tmp_path / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), tmp_path / "draft")
        (tmp_path / "draft").rename(table_dir / f"{file_index}.parquet")

    for name in SCHEMAS:
        write_landing_file(name, 0, [])
    job = DailyActivationTotals(spark, trigger={"processingTime": "1 second"})
    query = job.follow(
        StreamedInputs(spark, str(tmp_path)), Inputs(spark, str(tmp_path))
    )
    try:
        write_landing_file("device_geo", 1, [report(1, protocol="v4")])
        write_landing_file("device_v4", 1, [report(1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_tuples(job.read().select("imei_sum", "mid_sum")) == [(1, 1)]


def test_streaming_cleaning_matches_batch_detail(
    spark, deliver_with_crash, fleet, awkward_dir
):
    job = CleanOpenReports(spark)
    deliver_with_crash(job, shuffled(fleet.reports(["open"])))
    detail_sql = f"""WITH {DETAIL_CTE}
        SELECT id, {UNIFIED_COLUMNS}, sim2_carrier FROM detail WHERE feed = 'open'"""
    assert_matches_sql(job.read(), awkward_dir, detail_sql)


def test_reports_join_lookups_regardless_of_arrival_order(
    spark, deliver_with_crash, fleet
):
    job = LocatedReports(spark)
    reports = fleet.reports(["v4"])
    lookups = [row for row in fleet.tables["device_geo"] if row["protocol"] == "v4"]
    deliver_with_crash(job, shuffled(reports + lookups))
    join_key = ("pt", *ADDRESS_KEY)
    location_columns = ("country_en", "province_zh", "city_zh")
    lookups_by_key = group_by_key(lookups, join_key)
    located_rows = job.read().collect()
    matched = [row for row in reports if values_of(row, join_key) in lookups_by_key]
    assert sorted(row[:6] for row in located_rows) == sorted(
        group_by_key(matched, (*REPORT, *ADDRESS_KEY))
    )
    for row in located_rows:
        candidates = [
            values_of(lookup, location_columns)
            for lookup in lookups_by_key[values_of(row, join_key)]
        ]
        assert values_of(row, location_columns) in candidates


def test_hourly_counts_handle_duplicates_late_rows_and_bad_timestamps(
    spark, deliver_with_crash, fleet
):
    job = HourlyReportCounts(spark)
    deliver_with_crash(job, by_day(fleet.reports(NUMERIC_DUMPS)))
    rows_with_hour = [
        row | {"hour": row["up_time"] // 3600 * 3600}
        for row in get_plausible_reports(fleet)
    ]
    assert sorted_tuples(job.read()) == sorted(
        (
            *key,
            len(rows),
            sum(row["up_time"] < midnight_timestamp(row["pt"]) for row in rows),
        )
        for key, rows in group_by_key(rows_with_hour, ["feed", "hour"]).items()
    )


def test_older_report_never_overwrites_newer_report(spark, deliver_with_crash, fleet):
    job = LatestDeviceState(spark)
    deliver_with_crash(job, shuffled(fleet.reports(NUMERIC_DUMPS)))
    state_df = job.read()
    assert sorted_tuples(state_df) == sorted(
        values_of(
            max(rows, key=lambda row: values_of(row, ("up_time", *REPORT))),
            state_df.columns,
        )
        for rows in group_by_key(get_plausible_reports(fleet), DEVICE_KEY).values()
    )


def test_sessions_match_reference_sessionization(spark, deliver_with_crash, fleet):
    job, expected = ReportSessions(spark), []
    deliver_with_crash(job, by_day(fleet.reports(NUMERIC_DUMPS)))
    event_counts = Counter(
        (row["mid"], row["up_time"])
        for row in get_plausible_reports(fleet)
        if row["mid"]
    )
    for (mid, event_time), count in sorted(event_counts.items()):
        start = event_time
        if expected and expected[-1][0] == mid and event_time - expected[-1][2] <= 1800:
            _, start, _, previous_count = expected.pop()
            count += previous_count
        expected.append((mid, start, event_time, count))
    assert sorted_tuples(job.read()) == expected
    assert 0 < job.closed().count() < len(expected)


def test_report_at_max_lateness_still_merges_two_sessions(spark, deliver):
    job = ReportSessions(spark, late_days=0)
    start = midnight_timestamp("2017-02-08")
    separate_sessions = [
        report(n, "2017-02-08", up_time=start + n * 1800) for n in (-1, 1)
    ]
    latest_report = report(
        2, "2017-02-15", mid="other", up_time=midnight_timestamp("2017-02-16") - 1
    )
    deliver(
        job,
        [*separate_sessions, latest_report],
        [latest_report],
        [
            report(3, "2017-02-15", up_time=start),
            report(4, "2017-02-15", up_time=start + 3601),
        ],
    )
    assert sorted_tuples(job.read().where("mid = 'm'")) == [
        ("m", start - 1800, start + 1800, 3),
        ("m", start + 3601, start + 3601, 1),
    ]


def test_each_cloned_imei_triggers_one_alert_with_evidence(
    spark, deliver_with_crash, fleet
):
    job = CloneAlerts(spark)
    reports = fleet.reports(NUMERIC_DUMPS)
    deliver_with_crash(job, shuffled(reports))
    mids_by_imei = {
        imei: {row["mid"] for row in rows if row["mid"]}
        for (imei,), rows in group_by_key(reports, ["imei"]).items()
        if len(imei) == 15 and imei.isdigit()
    }
    alerts = sorted_tuples(job.read())
    assert alerts and [imei for imei, _ in alerts] == sorted(
        i for i in mids_by_imei if len(mids_by_imei[i]) >= 5
    )
    for imei, evidence in alerts:
        assert len(evidence) == 5 and evidence == sorted(
            mids_by_imei[imei].intersection(evidence)
        )


def test_clone_alert_triggers_on_fifth_distinct_install(spark, deliver):
    job, alert_counts = CloneAlerts(spark), []
    for mids in ("abcda", "e", "fghij"):
        deliver(job, [report(ord(mid), mid=mid) for mid in mids])
        alert_counts.append(job.read().count())
    assert alert_counts == [0, 1, 1]


@pytest.mark.parametrize("kind", [HourlyReportCounts, ReportSessions])
def test_late_dump_is_counted_within_watermark_and_raises_beyond_it(
    spark, deliver, kind
):
    def make_dump(report_id: int, day: str, age_days: int = 0) -> list[dict]:
        return [
            report(report_id, day, up_time=midnight_timestamp(day) - age_days * 86400)
        ]

    job = kind(spark, late_days=2)
    deliver(
        job,
        make_dump(1, "2017-02-20"),
        make_dump(2, "2017-02-20"),
        make_dump(3, "2017-02-18", age_days=7),
    )
    assert sum(row.reports for row in job.read().collect()) == 3
    with pytest.raises(LateDumpError, match="dropped 1 late"):
        deliver(job, make_dump(4, "2017-02-08"))
    with pytest.raises(LateDumpError):
        kind(spark, job.path).read()
