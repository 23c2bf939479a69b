import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from firstlight.llm import queries
from firstlight.llm.simhash import SimHash, find_near_duplicate_links, deduplicate_near
from firstlight.operators.key_filter import MAX_BYTES_SETTING
from firstlight.storage.scratch import cut_lineage
from tests.llm.graphs import reference_components
from tests.llm.support import (
    row_multiset,
    make_incompressible_text,
    make_numbered_documents,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_close_pairs(fingerprints: list[int], max_distance: int) -> np.ndarray:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)


@pytest.fixture(scope="module")
def expected(corpus_rows) -> list[tuple]:
    """Compute (doc_id, fingerprint, component_id, reference component) per row by brute force."""
    fingerprints = [reference_fingerprint(text) for _, text, *_ in corpus_rows]
    components = reference_components(
        len(fingerprints), find_close_pairs(fingerprints, 3)
    )
    ids_by_component = {}
    for (doc_id, *_), component in zip(corpus_rows, components):
        ids_by_component.setdefault(component, []).extend(
            [] if doc_id is None else [doc_id]
        )
    return [
        (
            row[0],
            f"{value:016x}",
            min(ids_by_component[component], default=None),
            component,
        )
        for row, value, component in zip(corpus_rows, fingerprints, components)
    ]


def test_query_matches_brute_force(spark, corpus_dir, expected):
    result_df = queries.near_duplicates(spark, corpus_dir)
    assert row_multiset(result_df, "doc_id", "fingerprint", "component_id") == Counter(
        r[:3] for r in expected
    )


def test_keeps_exactly_one_row_per_component(corpus, expected):
    deduped_df = deduplicate_near(corpus)
    assert deduped_df.dtypes == corpus.dtypes
    components = {row[2:] for row in expected}
    assert row_multiset(deduped_df, "doc_id", "node") == Counter(
        (min_id, "given node") for min_id, _ in components
    )


@pytest.mark.parametrize(
    "filter_bytes, moved", [("65536", 200), ("8", 400)], ids=["roomy", "full"]
)
def test_each_text_is_shuffled_at_most_once(
    spark, configure, shuffled_bytes, filter_bytes, moved
):
    configure({MAX_BYTES_SETTING: filter_bytes})
    texts = [make_incompressible_text(i, 10_000) for i in range(200)]
    docs_df = cut_lineage(
        make_numbered_documents(spark, [*texts, *map(str.upper, texts)])
    )
    deduped_rows = Counter()
    total_bytes = shuffled_bytes(
        lambda: deduped_rows.update(
            row_multiset(deduplicate_near(docs_df), "doc_id", "text")
        )
    )
    assert deduped_rows == Counter(enumerate(texts))
    assert total_bytes < 1.2 * moved * len(texts[0])


@pytest.mark.parametrize("distance, block_rows", [(3, 1024), (3, 16), (1, 16), (5, 64)])
def test_links_yield_same_components_as_brute_force(
    spark, configure, distance, block_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    base_hashes = [rng.getrandbits(64) for _ in range(600)]
    neighbors = [
        flip_random_bits(value, rng.randint(distance - 1, distance + 1))
        for value in base_hashes
    ]
    cluster = [flip_random_bits(base_hashes[0], rng.randint(1, 4)) for _ in range(600)]
    fingerprints = sorted(
        {(value + 2**63) % 2**64 - 2**63 for value in base_hashes + neighbors + cluster}
    )
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "node long"
    ).coalesce(2)
    links_df = find_near_duplicate_links(
        nodes_df, SimHash(max_distance=distance, block_rows=block_rows)
    ).distinct()
    node_index = {value: i for i, value in enumerate(fingerprints)}
    actual = reference_components(
        len(fingerprints),
        [(node_index[a], node_index[b]) for a, b in links_df.collect()],
    )
    assert actual == reference_components(
        len(fingerprints), find_close_pairs(fingerprints, distance)
    )
