import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstlight.storage.day_table import DayTable
from tests.support.compare import get_file_mtimes, sorted_tuples
from tests.support.tables import make_df

SCHEMA = "pt string, value string"
ONE = "2017-02-07"
TWO = "2017-02-08"
THREE = "2017-02-09"
ROWS = [(ONE, None), (ONE, ""), (TWO, "b"), (TWO, "b"), (THREE, "c")]


@pytest.fixture
def table(spark, tmp_path, request) -> DayTable:
    file_format = getattr(request, "param", "parquet")
    day_table = DayTable(
        spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), file_format
    )
    day_table.write(make_df(spark, SCHEMA, ROWS))
    return day_table


@pytest.mark.parametrize("table", ["parquet", "avro", "orc"], indirect=True)
def test_rows_round_trip_and_can_be_filtered_by_day(table):
    assert sorted_tuples(table.read()) == ROWS
    assert (
        sorted_tuples(table.before(TWO))
        == sorted_tuples(table.read([ONE, "2020-01-01"]))
        == ROWS[:2]
    )
    assert (
        sorted_tuples(table.read([])) == sorted_tuples(table.read(["2020-01-01"])) == []
    )


def test_replace_is_idempotent_and_overwrites_only_target_partition(spark, table):
    original_mtimes = get_file_mtimes(table.path, ONE, THREE)
    for _ in range(2):
        table.replace(
            make_df(spark, SCHEMA, [(TWO, "new"), (THREE, "not asked for")]), [TWO]
        )
        assert sorted_tuples(table.read()) == [*ROWS[:2], (TWO, "new"), ROWS[4]]
    assert get_file_mtimes(table.path, ONE, THREE) == original_mtimes


@pytest.mark.parametrize("table", ["parquet", "avro"], indirect=True)
def test_partition_without_new_rows_is_cleared_and_can_be_repopulated(spark, table):
    table.replace(make_df(spark, SCHEMA, [(TWO, "new")]), [ONE, TWO])
    assert sorted_tuples(table.read()) == [(TWO, "new"), ROWS[4]]
    table.replace(make_df(spark, SCHEMA, ROWS), [ONE, TWO])
    assert sorted_tuples(table.read()) == ROWS


def test_failed_write_leaves_partition_unchanged(spark, table):
    failing_expr = F.when(F.col("id") == 999, F.raise_error("lost")).otherwise("new")
    df = spark.range(1000, numPartitions=4).select(
        F.lit(TWO).alias("pt"), failing_expr.alias("value")
    )
    with pytest.raises(PySparkException):
        table.replace(df, [TWO])
    assert sorted_tuples(table.read()) == ROWS


@pytest.mark.parametrize("leftover", [".spark-staging-1", "_temporary"])
def test_staging_files_from_aborted_write_are_ignored(table, leftover):
    shutil.copytree(
        Path(table.path, f"pt={TWO}"), Path(table.path, leftover, f"pt={TWO}")
    )
    assert sorted_tuples(table.read()) == ROWS
    assert table.stored_days() == [ONE, TWO, THREE]


def test_parquet_uses_zstd_unless_session_sets_codec(table, configure):
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    table.replace(table.read([TWO]), [TWO])
    codecs = [file.split(".")[-2] for file in sorted(table.read().inputFiles())]
    assert (codecs, sorted_tuples(table.read())) == (["zstd", "snappy", "zstd"], ROWS)


def test_replace_rejects_non_date_partition_values(table):
    with pytest.raises(ValueError):
        table.replace(table.read(), ["../elsewhere"])


def test_append_batch_is_idempotent(spark, tmp_path):
    day_table = DayTable(
        spark, str(tmp_path), StructType.fromDDL(f"{SCHEMA}, batch bigint")
    )
    for batch_id in (0, 1, 1):
        day_table.append_batch(make_df(spark, SCHEMA, [(ONE, "a")]), batch_id)
    assert sorted_tuples(day_table.read([ONE])) == [(ONE, "a", 0), (ONE, "a", 1)]


def test_registering_again_discovers_new_partitions(spark, table):
    table.register("days")
    table.write(make_df(spark, SCHEMA, [("2017-02-10", "d")]))
    table.register("days")
    assert sorted_tuples(spark.sql("SELECT pt, value FROM days")) == [
        *ROWS,
        ("2017-02-10", "d"),
    ]
    spark.sql("DROP TABLE days")
