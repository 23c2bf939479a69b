"""Embedding deduplication using random hyperplane LSH, cosine similarity and connected components.

A vector's sketch holds the sign bits of 256 random projections (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002), and each hash table buckets vectors by a subset of these
bits. Only the sketches are replicated to every table. A pair with similar sketches is a candidate
in the first table where it collides, and its vectors are joined in only there for comparison in
double precision. There are thus no false positives, and links are counted per vector without
materializing an edge list. Identical vectors are deduplicated before the search.

Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Nor
are vectors of different dimensions. Duplicate rows link to each other. A null `vec_id` is never
kept, and is the component ID only if the component has no other ID. Empty input gives empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.llm.spans import nested_literal
from firstlight.llm.tiles import UnionFind, map_tiles, with_components
from firstlight.operators.joins import join_salted
from firstlight.operators.key_filter import prefilter_by_keys
from firstlight.storage.scratch import cut_lineage

_SKETCH_WORDS = 4
_PLANES = 64 * _SKETCH_WORDS

# A bucket ID packs the vector dimension, the table index and a hash of the sign bits.
_SIGN_BITS, _TABLE_BITS = 31, 12


@dataclass(frozen=True)
class LshLayout:
    """Per-table sign bit masks and the maximum Hamming distance between candidate sketches."""

    masks: np.ndarray
    max_distance: int


@dataclass(frozen=True)
class HyperplaneLsh:
    """LSH settings that link a pair at cosine similarity `threshold` with probability `recall`.

    Recall is higher for more similar pairs. Each table uses enough sign bits to keep buckets near
    `bucket_rows`, and the number of tables is chosen to meet `recall` at any dataset size.
    `block_rows` limits how many rows a task compares at a time and does not affect the result.
    """

    threshold: float = 0.9
    recall: float = 0.999
    bucket_rows: int = 256
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def layout(self, num_vectors: int) -> LshLayout:
        """Compute the hash table layout for searching `num_vectors` vectors."""
        bits_per_table = min(
            (num_vectors // self.bucket_rows + 1).bit_length(), _SIGN_BITS
        )
        flip_prob = math.acos(self.threshold) / math.pi
        # For a pair at the threshold: P(Hamming distance = d) and P(collision in a table | d).
        distance_probs, collision_probs = [], []
        while 1 - sum(distance_probs) > (1 - self.recall) / 10:
            distance = len(distance_probs)
            equal_bits = _PLANES - len(distance_probs)
            distance_probs.append(
                math.comb(_PLANES, equal_bits)
                * flip_prob**distance
                * (1 - flip_prob) ** equal_bits
            )
            collision_probs.append(
                math.comb(equal_bits, bits_per_table)
                / math.comb(_PLANES, bits_per_table)
            )
        for num_tables in range(1, 1 << _TABLE_BITS):
            if (
                distance_probs @ (1 - (1 - np.array(collision_probs)) ** num_tables)
                >= self.recall
            ):
                selected_bits = np.tile(
                    np.arange(_PLANES) < bits_per_table, (num_tables, 1)
                )
                masks = _pack_sign_bits(
                    np.random.default_rng(self.seed).permuted(selected_bits, axis=1)
                )
                return LshLayout(masks, len(distance_probs) - 1)
        raise ValueError("this recall would take too many tables; raise bucket_rows")


def mark_near_duplicate_vectors(
    vectors: DataFrame, lsh: HyperplaneLsh = HyperplaneLsh()
) -> DataFrame:
    """Return (`vec_id`, `n_links`, `component_id`, `kept`) for each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows that are directly linked. `component_id` is the smallest
    `vec_id` in the connected component, and rows with that ID are marked as kept.
    """
    keyed = vectors.select(
        "vec_id", "embedding", _vector_key(F.col("embedding")).alias("key")
    )
    grouped = keyed.dropna(subset="key").groupBy("key", "embedding")
    nodes = cut_lineage(
        grouped.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("rows")
        ).withColumn("node", F.monotonically_increasing_id())
    )
    links = cut_lineage(_find_links(nodes, lsh))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_components(
        nodes.drop("embedding").join(link_counts, "node", "left"),
        links.select("node", "root"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_salted(keyed.drop("embedding"), components, ["key"], "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("rows") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _vector_key(vector: Column) -> Column:
    """Return a 128-bit hash key for a finite, nonzero vector without nulls, or null otherwise."""
    # NaN sorts above infinity, so it is caught as the largest component.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & ~F.exists(vector, F.isnull)
    hashes = (F.xxhash64(F.lit(i), vector).alias(f"half{i}") for i in range(2))
    return F.when(is_valid, F.struct(*hashes))


def _find_links(nodes: DataFrame, lsh: HyperplaneLsh) -> DataFrame:
    """Return the linked row count (`links`) and component `root` per linked `node` and tile."""
    layout = lsh.layout(nodes.count())
    sketch = _compute_sketch(F.col("embedding"), lsh.seed)
    dim = F.size("embedding").cast("long")
    nodes = cut_lineage(
        nodes.select(
            "node", "rows", "embedding", sketch.alias("sketch"), dim.alias("length")
        )
    )
    masks = nested_literal(layout.masks.tolist(), "array<array<long>>")
    sign_hash = F.xxhash64(
        *(F.expr(f"sketch[{i}] & mask[{i}]") for i in range(_SKETCH_WORDS))
    )
    table_key = F.shiftleft("length", _TABLE_BITS) + F.col("table")
    bucket = F.shiftleft(table_key, _SIGN_BITS) + sign_hash.bitwiseAND(
        2**_SIGN_BITS - 1
    )
    sketches = nodes.select("*", F.posexplode(masks).alias("table", "mask")).select(
        bucket.alias("bucket"), "node", "sketch"
    )
    filter_candidates = partial(_filter_candidate_rows, layout=layout)
    candidate_keys = map_tiles(
        sketches, filter_candidates, "bucket long, node long", lsh.block_rows
    )
    candidate_keys = cut_lineage(candidate_keys.distinct())
    candidates = cut_lineage(
        candidate_keys.join(prefilter_by_keys(nodes, candidate_keys, ["node"]), "node")
    )
    verify = partial(_verify_candidates, layout=layout, threshold=lsh.threshold)
    return map_tiles(
        candidates, verify, "node long, root long, links long", lsh.block_rows
    )


def _compute_sketch(embedding: Column, seed: int) -> Column:
    @F.arrow_udf("array<long>")
    def project(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        sketches = np.empty((len(embeddings), _SKETCH_WORDS), np.int64)
        for dim in np.unique(dims):
            planes = np.random.default_rng([seed, dim]).standard_normal((dim, _PLANES))
            dim_mask = dims == dim
            sketches[dim_mask] = _pack_sign_bits(
                _rescale_vectors(embeddings.filter(dim_mask)) @ planes > 0
            )
        list_array = pa.FixedSizeListArray.from_arrays(sketches.ravel(), _SKETCH_WORDS)
        return list_array.cast(pa.list_(pa.int64()))

    return project(embedding)


def _pack_sign_bits(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=1).view(np.int64)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _rescale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert vectors to doubles, scaled by powers of two so that their squares can't overflow."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _filter_candidate_rows(
    rows: pa.RecordBatch, bounds: np.ndarray, layout: LshLayout
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(rows), bool)
    for start, end in pairwise(bounds):
        for indices in _find_candidate_pairs(rows[start:end], layout):
            is_candidate[start + indices] = True
    yield rows.select(["bucket", "node"]).filter(is_candidate)


def _verify_candidates(
    rows: pa.RecordBatch, bounds: np.ndarray, layout: LshLayout, threshold: float
) -> Iterator[pa.RecordBatch]:
    nodes = rows["node"].to_numpy()
    weights = rows["rows"].to_numpy()
    union_find = UnionFind(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    for start, end in pairwise(bounds):
        left, right = _find_candidate_pairs(rows[start:end], layout)
        vectors = _rescale_vectors(rows["embedding"][start:end])
        norms = np.linalg.norm(vectors, axis=1)
        is_match = (vectors @ vectors.T)[left, right] / (
            norms[left] * norms[right]
        ) >= threshold
        left = start + left[is_match]
        right = start + right[is_match]
        np.add.at(link_counts, left, weights[right])
        np.add.at(link_counts, right, weights[left])
        union_find.unite(left, right)
    result = pa.record_batch(
        {"node": nodes, "root": nodes[union_find.roots], "links": link_counts}
    )
    yield result.filter(link_counts > 0)


def _find_candidate_pairs(
    tile: pa.RecordBatch, layout: LshLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of pairs with similar sketches that first collide in this tile's table."""
    block, low_block, high_block = (
        tile[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    low_indices = np.flatnonzero(block == low_block)
    high_indices = np.flatnonzero(block == high_block)
    sketches = _to_matrix(tile["sketch"]).view(np.uint64)
    distances = np.zeros((len(low_indices), len(high_indices)), np.uint16)
    for words in sketches.T:
        distances += np.bitwise_count(words[low_indices, None] ^ words[high_indices])
    is_similar = distances <= layout.max_distance
    left, right = np.nonzero(
        np.triu(is_similar, 1) if low_block[0] == high_block[0] else is_similar
    )
    left = low_indices[left]
    right = high_indices[right]
    current_table = (tile["bucket"][0].as_py() >> _SIGN_BITS) % 2**_TABLE_BITS
    for table_index, mask in enumerate(
        layout.masks[: current_table + 1].view(np.uint64)
    ):
        if not len(left):
            break
        collides = ~((sketches[left] ^ sketches[right]) & mask).any(axis=1)
        is_candidate = collides if table_index == current_table else ~collides
        left = left[is_candidate]
        right = right[is_candidate]
    return left, right
