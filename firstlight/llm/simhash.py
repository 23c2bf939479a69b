"""Near-duplicate detection with SimHash and an anchor-point search for similar fingerprints.

Anchors are the codewords of a covering code (Afrati et al., "Anchor-Points Algorithms for Hamming
and Edit Distances Using MapReduce", 2014). A fingerprint's primary bucket is the anchor that covers
it, and it probes every other anchor within the covering radius plus the distance threshold (marked
`is_visitor`). It therefore reaches the primary bucket of every fingerprint within the threshold, so
comparing each bucket's primary rows with the rest of the bucket finds every matching pair.

A code over all 64 bits would replicate each fingerprint to about ten thousand anchors. However,
fingerprints within d bits differ by at most d // 2 in one of their halves, so each half is covered
separately by the perfect Hamming code of length 31 and radius 1. For d = 3, each half probes up to
32 of the 2**27 anchors.

Null or empty text has fingerprint zero and is matched like any other. Duplicate rows belong to the
same cluster. A cluster's ID is null only if all of its `doc_id` values are null. Empty input
produces an empty result.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.llm.corpus import (
    limit_arrow_batch_size,
    get_last_document_per_group,
    select_preserving_schema,
    text_key,
    text_or_empty,
)
from firstlight.llm.spans import nested_literal
from firstlight.llm.tiles import UnionFind, map_tiles, with_components
from firstlight.operators.joins import join_salted, join_sparse
from firstlight.operators.key_filter import KeyFilter, prefilter_by_keys
from firstlight.storage.scratch import cut_lineage

_CHECK_BITS = 5
_CODE_BITS = 2**_CHECK_BITS - 1

# Long texts are split into words in chunks of about 1 MiB.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,1048576}\S*")


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Shingles of `shingle_words` words are hashed with `seed`, and fingerprints
    match if their Hamming distance is at most `max_distance`.

    `block_rows` limits how many rows a task compares at a time and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 7:
            raise ValueError(
                "shingles need at least one word, and the distance must be 0 to 7"
            )


def mark_near_copies(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Return (`doc_id`, `fingerprint`, `component_id`, `component_size`) for each row of `docs`.

    `component_id` is the smallest `doc_id` in the row's connected component of near duplicates.
    """
    return _cluster_documents(docs, method).select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id", "component_size"
    )


def deduplicate_near(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per cluster, with the smallest `doc_id`, even if that ID is duplicated.

    Rows are selected by key, without carrying their text. Only candidates for removal are shuffled.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        row_key = F.struct("doc_id", "text_key").alias("identity")
        has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("is_first")
        duplicates = _cluster_documents(rows, method).where(F.col("component_size") > 1)
        members = cut_lineage(
            duplicates.groupBy(row_key, "component", has_min_id).count()
        )
        min_id_members = members.where("is_first")
        tied_components = (
            min_id_members.groupBy("component")
            .agg(F.sum("count").alias("rows"))
            .where("rows > 1")
        )
        tied_members = cut_lineage(
            join_salted(min_id_members, tied_components, ["component"], "left_semi")
        )
        excluded_keys = (
            members.where(~F.col("is_first"))
            .unionByName(tied_members)
            .select("identity")
        )

        keyed = rows.withColumn("text_key", text_key()).select("*", row_key)
        tied_rows = join_salted(
            prefilter_by_keys(keyed, tied_members, ["identity"]),
            tied_members,
            ["identity"],
        )
        resolved_ties = get_last_document_per_group(tied_rows, ["component"]).select(
            keyed.columns
        )
        return join_sparse(keyed, excluded_keys, ["identity"], "left_anti").unionByName(
            resolved_ties
        )

    return select_preserving_schema(docs, ["doc_id", "text"], deduplicate)


def fingerprint(text: Column, method: SimHash = SimHash()) -> Column:
    """Compute the 64-bit SimHash of a non-null text.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles. Words are split
    on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time, and a
    text with too few words forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_fingerprint(text.as_py(), method) for text in encoded], pa.int64()
        )

    return simhash(text)


def _fingerprint(text: bytes, method: SimHash) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, method.shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(method.seed)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    words, has_full_shingle = [], False
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[start:] for start in range(size))))
            words, has_full_shingle = words[len(words) - size + 1 :], True
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def find_near_duplicate_links(
    nodes: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Return (`node`, `root`) edges that give the same connected components as all matching pairs.

    `nodes` must be materialised and have distinct `node` values.
    """
    probes = _assign_probe_buckets(nodes, 1 + method.max_distance // 2)
    # Probes into buckets with no primary rows cannot match, so drop them before the shuffle.
    primary_bucket_filter = KeyFilter.of(
        _assign_probe_buckets(nodes, 1), F.xxhash64("bucket")
    )
    return map_tiles(
        cut_lineage(
            probes.where(primary_bucket_filter.might_contain(F.xxhash64("bucket")))
        ),
        partial(_compare_tiles, max_distance=method.max_distance),
        "node long, root long",
        method.block_rows,
        order=["is_visitor"],
    )


def _assign_probe_buckets(nodes: DataFrame, radius: int) -> DataFrame:
    """Return (`node`, `bucket`, `is_visitor`) per anchor within `radius` of either half of a node.

    A word's syndrome is the XOR of i + 1 over its set bits i, and codewords have syndrome zero. The
    bit masks that flip a word to an anchor are therefore those with the same syndrome as the word.
    """
    masks_by_syndrome = [[] for _ in range(_CODE_BITS + 1)]
    for distance in range(radius + 1):
        for bits in combinations(range(_CODE_BITS), distance):
            masks_by_syndrome[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )

    def syndrome_bit(check_bit: int) -> Column:
        parity_mask = sum(
            1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1
        )
        return F.bit_count(F.col("word").bitwiseAND(parity_mask)) % 2 * (1 << check_bit)

    syndrome = reduce(add, map(syndrome_bit, range(_CHECK_BITS)))
    # Replace each half's top bit with its index so that the two halves use separate anchors.
    halves = (
        F.shiftright("node", 32 * half).bitwiseAND(2**_CODE_BITS - 1)
        + (half << _CODE_BITS)
        for half in range(2)
    )
    return (
        nodes.select("node", F.explode(F.array(*halves)).alias("word"))
        .select(
            "*",
            F.explode(
                nested_literal(masks_by_syndrome, "array<array<long>>")[syndrome]
            ).alias("way"),
        )
        .selectExpr("node", "word ^ way AS bucket", "bit_count(way) > 1 AS is_visitor")
    )


def _compare_tiles(
    rows: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each primary row with all later rows in its tile. Primary rows must sort first."""
    nodes = rows["node"].to_numpy()
    bits = nodes.view(np.uint64)
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    union_find = UnionFind(len(nodes))
    primary_idx = candidate_idx = np.flatnonzero(
        ~rows["is_visitor"].to_numpy(zero_copy_only=False)
    )
    while len(primary_idx):
        in_bounds = candidate_idx + 1 < tile_ends[primary_idx]
        primary_idx = primary_idx[in_bounds]
        candidate_idx = candidate_idx[in_bounds] + 1
        is_match = (
            np.bitwise_count(bits[primary_idx] ^ bits[candidate_idx]) <= max_distance
        )
        union_find.unite(primary_idx[is_match], candidate_idx[is_match])
    roots = nodes[union_find.roots]
    yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _cluster_documents(docs: DataFrame, method: SimHash) -> DataFrame:
    """Return each row's `doc_id`, `text_key`, fingerprint (`node`) and connected component."""
    limit_arrow_batch_size(docs.sparkSession)
    node = fingerprint(text_or_empty(), method).alias("node")
    fingerprints = cut_lineage(
        docs.select("doc_id", text_key().alias("text_key"), node)
    )
    nodes = cut_lineage(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    return join_salted(
        fingerprints,
        with_components(nodes, find_near_duplicate_links(nodes, method)),
        ["node"],
    )
