"""Skew-tolerant pairwise comparison within buckets, shared by text and embedding deduplication.

Oversized buckets are split into blocks, and each pair of blocks forms a tile that can be processed
independently. Every pair of rows is covered, and no task holds more than two blocks of a bucket at
a time. Each tile emits fewer edges than it has rows: just enough to preserve connectivity.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.operators.graph import connected_components
from firstlight.operators.joins import join_salted
from firstlight.storage.scratch import cut_lineage

_TILE_KEY = ("bucket", "low_block", "high_block")

# Takes a batch of n complete, contiguous tiles and the n + 1 row offsets of their boundaries.
TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def map_tiles(
    bucket_members: DataFrame,
    compare: TileFunction,
    schema: str,
    block_rows: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `compare` to the tiles of `bucket_members`, which has one row per `bucket` and `node`.

    Any two nodes in a bucket share the tile whose `low_block` and `high_block` match their `block`
    values. Each block has about `block_rows` rows, and rows within a tile are sorted by `order`.
    """
    block_counts = bucket_members.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    oversized_buckets = cut_lineage(block_counts.where(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1)).cast("int")
    tiled = (
        join_salted(bucket_members, oversized_buckets, ["bucket"], "left")
        .withColumn("block", F.pmod(F.hash("node"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("blocks", "partner")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _rebatch_by_tile(batches):
            yield from compare(rows, bounds)

    sorted_tiles = tiled.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, *order
    )
    return sorted_tiles.mapInArrow(compare_partition, schema)


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches on tile boundaries so that no tile is split across batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = np.stack([rows[name].to_numpy() for name in _TILE_KEY])
        tile_starts = np.flatnonzero(
            np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]
        )
        if len(tile_starts) > 1:
            yield rows.slice(0, tile_starts[-1]), tile_starts
        pending = rows.slice(tile_starts[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])


class UnionFind:
    """Vectorised union-find over the row indices of a batch."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, `component_id` and `component_size` to materialised `nodes` using `edges`.

    Each `node` represents `rows` equivalent rows whose smallest ID is `first_id`. `component` is the
    smallest node in its connected component, `component_id` is the component's smallest ID, and
    `component_size` is its total row count.
    """
    joined = nodes.join(connected_components(edges), "node", "left")
    labelled_nodes = cut_lineage(
        joined.withColumn("component", F.coalesce("component", "node"))
    )
    component_stats = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("rows").alias("component_size")
    )
    return join_salted(labelled_nodes, component_stats, ["component"])
