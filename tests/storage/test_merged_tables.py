"""Tests for the journal and the snapshot, upsert and batch tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstlight.storage.batch_table import BatchTable
from firstlight.storage.journal import Journal
from firstlight.storage.snapshot_table import SnapshotTable
from firstlight.storage.upsert_table import UpsertTable
from tests.support.compare import sorted_tuples
from tests.support.tables import make_df

SCHEMA = "key string, version int"


def test_journal_returns_latest_committed_state(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == {}
    for number in range(11):
        journal.save(number=number)
    (tmp_path / "000000012.json.draft").write_text('{"cut off')
    assert journal.latest() == {"number": 10}
    journal.save(number=11)
    assert journal.latest() == {"number": 11}


def test_failed_commit_preserves_current_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    assert sorted_tuples(table.read()) == []
    table.commit(make_df(spark, SCHEMA, [("a", 1)]), source="first")
    with pytest.raises(PySparkException):
        table.commit(
            table.read().withColumn("key", F.raise_error("lost")), source="second"
        )
    assert (sorted_tuples(table.read()), table.notes()) == (
        [("a", 1)],
        {"source": "first"},
    )


def test_readers_have_snapshot_isolation(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    table.commit(make_df(spark, SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    table.commit(snapshot_df.withColumn("version", F.lit(2)))
    assert (sorted_tuples(snapshot_df), sorted_tuples(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_upsert_keeps_highest_version_across_replays_and_compaction(spark, tmp_path):
    schema = StructType.fromDDL(SCHEMA)
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], ["version"], max_parts=2)
    for batch in (
        [("a", 5), ("b", 1)],
        [("a", 3)],
        [("a", 3)],
        [],
        [("b", 2), (None, 1)],
    ):
        table.upsert(make_df(spark, SCHEMA, batch))
    assert sorted_tuples(table.read()) == [(None, 1), ("a", 5), ("b", 2)]
    assert sorted_tuples(
        table.look_up(make_df(spark, "key string", ["b", "c"]), ["key"])
    ) == [("b", 2)]
    assert table.superseded() == [f"{tmp_path}/part-{number}" for number in range(4)]


def test_batch_table_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA))
    assert sorted_tuples(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(make_df(spark, SCHEMA, [("a", batch_id)]), batch_id)
    assert sorted_tuples(table.read()) == [("a", 0), ("a", 1)]
    assert (
        sorted_tuples(table.read(range(0))),
        sorted_tuples(table.read(range(1))),
    ) == ([], [("a", 0)])
