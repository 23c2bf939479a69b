import pytest
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from firstlight import cli
from firstlight.model import DEVICE_KEY, DUMPS
from firstlight.plans import expected_sql
from firstlight.sources.files import resolve_provider
from firstlight.sources.inputs import Inputs, collect_distinct_days
from firstlight.sources.schemas import DICTIONARIES, dump_table
from firstlight.streaming.detail import CleanOpenReports
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.tables import EdgeCaseFleet, write_inputs

NOTIFICATIONS = []
PATH_ARGS = ["--inputs", "in", "--warehouse", "out"]


@pytest.mark.parametrize("days", [[], ["2017-02-07", "2017-02-08"], ["07.02.2017"]])
def test_anything_but_exactly_one_date_shows_the_usage(capsys, days):
    with pytest.raises(SystemExit) as stop:
        cli.main(["day", *days, *PATH_ARGS])
    assert stop.value.code == 2
    assert "usage: firstlight" in capsys.readouterr().err


def test_help_tells_what_each_job_is_for(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert "cohort_retention" in capsys.readouterr().out


def test_a_single_job_is_run_into_a_new_folder(spark, tmp_path, awkward_dir):
    output = str(tmp_path / "pairs")
    argv = ["run", "canonical_imei_pairs", "--inputs", awkward_dir, "--output", output]
    cli.run(spark, cli.parse_arguments(argv))
    assert_matches_sql(spark.read.parquet(output), awkward_dir, expected_sql.IMEI_PAIRS)


def test_a_stream_resumes_from_its_store(spark, tmp_path, awkward_dir):
    landing = f"{tmp_path}/landing"
    store = f"{tmp_path}/store"
    reports = Inputs(spark, awkward_dir).table("device_open")
    reports.write.parquet(f"{landing}/device_open.parquet")
    places = ["--inputs", awkward_dir, "--landing", landing, "--store", store]
    for _ in range(2):
        cli.run(spark, cli.parse_arguments(["stream", "clean_open_reports", *places]))
    assert CleanOpenReports(spark, store).read().count() == reports.count()


def note_visible_days(report: Row) -> None:
    NOTIFICATIONS.append(
        (
            report.pt,
            collect_distinct_days(SparkSession.active().table("sales.daily_counts")),
        )
    )


def test_avro_dump_folders_reach_named_tables_day_by_day(spark, tmp_path, caplog):
    days = ["2017-02-07", "2017-02-08"]
    data_dir = write_inputs(tmp_path / "tables", **EdgeCaseFleet(2, 200, days).tables)
    inputs = Inputs(spark, data_dir)
    avro = resolve_provider("avro")
    for name in (*DICTIONARIES, "imei_history"):
        inputs.table(name).write.save(f"{tmp_path}/in/{name}.avro", avro)
    for name in (*map(dump_table, DUMPS), "device_geo"):
        by = "protocol" if name == "device_geo" else "feed"
        inputs.table(name).write.partitionBy("pt", by).save(
            f"{tmp_path}/split/{name}", avro
        )
    for folder in list(tmp_path.glob("split/*/pt=*/*=*")):
        day = tmp_path / "dumps" / folder.parent.name.removeprefix("pt=")
        feed = folder.name.removeprefix("feed=").replace("protocol=", "geo_")
        day.mkdir(parents=True, exist_ok=True)
        folder.rename(day / feed.replace("open", "partners"))

    places = [
        "--inputs",
        f"{tmp_path}/in",
        "--dump-folders",
        f"{tmp_path}/dumps",
        "--folder-name",
        "open",
        "partners",
        "--input-format",
        "avro",
        "--warehouse",
        f"{tmp_path}/out",
        "--warehouse-format",
        "avro",
        "--database",
        "sales",
        "--table",
        "mid_history",
        "old_mids",
        "--table",
        "legacy_daily",
        "old_totals",
    ]
    spark.sql("CREATE DATABASE sales")
    inputs.table("mid_history").write.saveAsTable("sales.old_mids", partitionBy="pt")
    inputs.table("legacy_daily").write.saveAsTable("sales.old_totals")
    cli.run(spark, cli.parse_arguments(["set-up", days[0], *places]))
    scheduled = ["scheduled", "2017-03-01", "--notify", f"{__name__}:note_visible_days"]
    cli.run(spark, cli.parse_arguments([*scheduled, *places]))

    assert NOTIFICATIONS == [(days[0], days[:1]), (days[1], days)]
    assert "2017-02-09 still awaits v3, v4, v5, open" in caplog.text
    keys = (
        spark.table("sales.old_mids")
        .where(F.col("pt").isin(days))
        .select("pt", *DEVICE_KEY)
    )
    assert_matches_sql(keys, data_dir, expected_sql.NEW_MID_KEYS)
    columns = run_sql(data_dir, expected_sql.DAILY_COUNTS).column_names
    counts = spark.table("sales.daily_counts").select(*columns)
    assert_matches_sql(counts, data_dir, expected_sql.DAILY_COUNTS)
    spark.sql("DROP DATABASE sales CASCADE")
