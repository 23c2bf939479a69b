import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firstlight.llm import queries
from firstlight.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    shard_for_key,
    write_shards,
)
from tests.llm.support import row_multiset


def test_slots_are_contiguous_and_rows_move_only_to_added_shard(
    spark, corpus_dir, corpus_rows
):
    rows = queries.shards(spark, corpus_dir).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text, *_ in corpus_rows]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    )
    rows_per_shard = Counter(row.shard for row in rows)
    assert sorted((r.shard, r.slot) for r in rows) == [
        (shard, slot) for shard in range(40) for slot in range(rows_per_shard[shard])
    ]
    assert len({(r.doc_id, r.shard) for r in rows}) == len({r.doc_id for r in rows})
    destination_shards = [
        row.grown_shard for row in rows if row.grown_shard != row.shard
    ]
    assert (
        set(destination_shards) == {40} and len(destination_shards) < 2 * len(rows) / 41
    )


def test_distribution_follows_weights_and_keys_move_only_to_upweighted_shard(spark):
    old_weights = {0: 1.0, 5: 2.0, 9: 5.0}
    new_weights = {0: 1.0, 5: 4.0, 9: 5.0}
    keys_df = spark.range(40_000)
    transitions = row_multiset(
        keys_df,
        shard_for_key(F.col("id"), old_weights),
        shard_for_key(F.col("id"), new_weights),
    )
    for shard, weight in old_weights.items():
        share = (
            sum(count for (old, _), count in transitions.items() if old == shard)
            / 40_000
        )
        assert share == pytest.approx(weight / 8, abs=0.01)
    assert {new for old, new in transitions if old != new} == {5}


def test_slots_are_stable_after_repartitioning_with_hot_key(spark, configure):
    keys_df = spark.range(3000).selectExpr("if(id % 3 = 0, null, id) AS slot_key")
    baseline = row_multiset(
        assign_shards(keys_df, "slot_key", equal_shard_weights(3)), "*"
    )
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    )
    assert (
        row_multiset(
            assign_shards(keys_df.repartition(7), "slot_key", equal_shard_weights(3)),
            "*",
        )
        == baseline
    )
    assert len({(shard, slot) for _, shard, slot in baseline}) == 3000


def test_written_shards_contain_assigned_rows(spark, corpus, tmp_path):
    write_shards(corpus, "doc_id", equal_shard_weights(3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assigned_df = assign_shards(corpus, "doc_id", equal_shard_weights(3))
    assert row_multiset(written_df, "doc_id", "shard") == row_multiset(
        assigned_df, "doc_id", "shard"
    )
    assert row_multiset(written_df, "text") == row_multiset(corpus, "text")


@pytest.mark.parametrize("weights", [{}, {0: 1.0, 1: 0.0}])
def test_weights_must_be_positive(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), weights)
