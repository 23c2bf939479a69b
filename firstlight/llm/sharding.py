"""Sharding by weighted rendezvous hashing.

Each record is assigned to the shard with the highest score, computed from a hash of the record key
and shard ID and scaled by the shard's weight (Schindelhauer and Schomaker, "Weighted Distributed
Hash Tables", 2005). A shard's expected size is proportional to its weight. Scores are independent,
so adding, removing or reweighting a shard only moves records into or out of that shard.

Null is a valid key. Rows with the same key go to the same shard, regardless of their text.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.llm.spans import nested_literal
from firstlight.operators.ranking import with_row_index
from firstlight.storage.scratch import cut_lineage


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `num_shards` - 1."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the ID of the highest-scoring shard for `key`. Keys are hashed as strings."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    shards = nested_literal(
        [
            {"number": shard_id, "weight": weight}
            for shard_id, weight in weights.items()
        ],
        "array<struct<number: int, weight: double>>",
    )

    def score_shard(shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard["number"]), 12
        )
        score = F.log((hash_bits + 0.5) / float(1 << 52)) / shard["weight"]
        return F.struct(score.alias("score"), shard["number"].alias("number"))

    return F.array_max(F.transform(shards, score_shard))["number"]


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Mapping[int, float],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return (`key`, *`tiebreakers`, `shard`, `slot`) for each row.

    `slot` is a contiguous, zero-based row index within the shard, in a deterministic pseudorandom
    order. Rows with the same key are adjacent and sorted by the `tiebreakers` columns. Empty input
    produces an empty result.
    """
    columns = [key, *tiebreakers]
    aliases = [f"column{i}" for i in range(len(columns))]
    projected = records.select(*columns).toDF(*aliases)
    sharded = cut_lineage(
        projected.withColumn("shard", shard_for_key(F.col(aliases[0]), weights))
    )
    indexed = with_row_index(
        sharded, ["shard"], [_shuffle_hash(aliases[0]), *aliases], "slot"
    )
    return indexed.select(*aliases, "shard", "slot").toDF(*columns, "shard", "slot")


def write_shards(
    records: DataFrame, key: str, weights: Mapping[int, float], path: str
) -> None:
    """Write full records to a new directory as Parquet, partitioned by `shard` and in slot order.

    Large shards are written by multiple tasks. An existing `shard` column is overwritten.
    """
    sharded = records.withColumn("shard", shard_for_key(F.col(key), weights))
    sharded.orderBy("shard", _shuffle_hash(key), key).write.partitionBy(
        "shard"
    ).parquet(path)


def _shuffle_hash(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))
