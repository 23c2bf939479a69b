import math
from collections import Counter

import numpy as np
import pytest

from firstlight.llm import queries
from firstlight.llm.embedding_dedup import HyperplaneLsh, mark_near_duplicate_vectors
from tests.llm.graphs import reference_components
from tests.llm.support import row_multiset, write_table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).coalesce(3)


def similarity_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


@pytest.mark.parametrize("block_rows", [1024, 40])
def test_links_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(300, 32))
    cluster = base_vectors[0] + 0.25 * rng.normal(size=(200, 32))
    chain = base_vectors[1] + np.cumsum(0.3 * rng.normal(size=(40, 32)), axis=0)
    vectors = np.vstack(
        [base_vectors, cluster, chain, cluster[:30], [base_vectors[2]] * 50]
    ).astype(np.float32)
    lsh = HyperplaneLsh(recall=1 - 1e-9, block_rows=block_rows)
    adjacency = similarity_adjacency(vectors)
    components = reference_components(len(vectors), np.argwhere(adjacency))
    assert row_multiset(
        mark_near_duplicate_vectors(table(spark, vectors), lsh), "*"
    ) == Counter(
        (i, adjacency[i].sum(), component, i == component)
        for i, component in enumerate(components)
    )


def test_recalls_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    bases = np.linalg.qr(rng.normal(size=(1500, 64, 2))).Q
    cosines = np.where(np.arange(1500) < 1000, 0.9005, 0.8995)[:, None]
    neighbors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    vectors = np.vstack([bases[..., 0], neighbors]).astype(np.float32)
    link_counts = dict(
        mark_near_duplicate_vectors(table(spark, vectors))
        .select("vec_id", "n_links")
        .collect()
    )
    assert sum(link_counts[i] for i in range(1000)) >= 990
    assert not any(link_counts[i] for i in range(1000, 1500))


@pytest.mark.parametrize("vectors", [0, 10**3, 10**6, 10**10])
def test_lsh_layout_meets_target_recall_across_dataset_sizes(vectors):
    layout = HyperplaneLsh().layout(vectors)
    bit_flips = (
        np.random.default_rng(3).random((50_000, 256)) < math.acos(0.9) / math.pi
    )
    packed_flips = np.packbits(bit_flips, axis=1).view(np.int64)
    shares_bucket = np.any(
        [~(packed_flips & mask).any(axis=1) for mask in layout.masks], axis=0
    )
    false_negatives = np.sum(
        ~shares_bucket | (bit_flips.sum(axis=1) > layout.max_distance)
    )
    assert false_negatives <= 50 + 3 * math.sqrt(50)
    assert (
        vectors / 2 ** int(np.bitwise_count(layout.masks[0].view(np.uint64)).sum())
        <= 256
    )


def test_handles_invalid_and_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [3e37, 6e37]),
        (21, [1e-40, 2e-40]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0]), (None, None)]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    result_df = queries.embedding_duplicates(
        spark, write_table(df, tmp_path, "embeddings")
    )
    assert row_multiset(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == Counter(
        [
            *((i, 0, i, True) for i in (*range(14), 22, 23)),
            *[(20, 3, 20, True)] * 2,
            (None, 3, 20, False),
            (21, 3, 20, False),
            (None, 0, None, False),
        ]
    )
