from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import cycle

import pytest

from firstlight.llm import queries
from firstlight.llm.mixing import MixConfig, explicit_weights, mix_sources, plan_mix
from firstlight.operators.key_filter import MAX_BYTES_SETTING
from firstlight.storage.scratch import cut_lineage
from tests.llm.support import row_multiset, make_documents, make_incompressible_text


def exact_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        remaining = Fraction(3, 2) * sizes.total() - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_source_totals_are_within_half_a_document_of_exact_targets(
    spark, corpus_dir, corpus_rows
):
    word_counts = [
        (i, source, len((text or "").encode().split()))
        for i, text, _, source in corpus_rows
    ]
    sizes = Counter()
    for _, source, size in word_counts:
        sizes[source] += size
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in rows) == Counter(word_counts)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in exact_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows), rel=1e-12
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_deep_tree_sampling_has_no_document_length_bias(spark):
    docs_df = make_documents(
        spark, [(i, "word " * (1, 40)[i % 2]) for i in range(6000)]
    )
    config = MixConfig(explicit_weights({"web": 1}), volume=0.3, fan_in=10)
    rows = plan_mix(docs_df, config).collect()
    assert abs(sum(row.size * row.copies for row in rows) - 0.3 * 3000 * 41) <= 20
    for size in (1, 40):
        sampled_count = sum(row.copies for row in rows if row.size == size)
        assert sampled_count / 3000 == pytest.approx(0.3, abs=0.03)
    baseline = Counter((row.doc_id, row.copies) for row in rows)
    assert (
        row_multiset(plan_mix(docs_df.repartition(7), config), "doc_id", "copies")
        == baseline
    )
    assert (
        row_multiset(plan_mix(docs_df, replace(config, seed=1)), "doc_id", "copies")
        != baseline
    )


def test_mix_replicates_full_rows_according_to_plan(corpus):
    config = MixConfig(
        explicit_weights({"src0": 1, None: 1, "web": 3}), volume=0.1, max_repeats=3
    )
    planned_copies = Counter()
    for row in plan_mix(corpus, config).collect():
        planned_copies[row.doc_id, row.source, "given copies"] += row.copies
    mixed_df = mix_sources(corpus, config)
    assert mixed_df.dtypes == corpus.dtypes
    assert row_multiset(mixed_df, "doc_id", "source", "copies") == +planned_copies
    assert {source for _, source, _ in +planned_copies} == {"src0", None, "web"}
    assert planned_copies[-9, "web", "given copies"] == 3


@pytest.mark.parametrize("filter_bytes", ["1024", "8"], ids=["crowded", "full"])
def test_filter_size_does_not_affect_copy_counts(spark, configure, filter_bytes):
    configure(
        {MAX_BYTES_SETTING: filter_bytes, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rows = [(i, "word " * (i % 9), "en", f"source{i % 3}") for i in range(2000)]
    docs_df = cut_lineage(
        make_documents(spark, rows + [(None, "hot", "en", None)] * 1000)
    )
    config = replace(queries.MIX_CONFIG, volume=1.0)
    planned_copies = Counter()
    for row in plan_mix(docs_df, config).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    assert {0, 1, 2} <= set(planned_copies.values())
    assert (
        row_multiset(mix_sources(docs_df, config), "doc_id", "source")
        == +planned_copies
    )


def test_mix_shuffles_small_fraction_of_text_bytes(spark, shuffled_bytes):
    docs_df = cut_lineage(
        make_documents(
            spark, [(i, make_incompressible_text(i, 4000)) for i in range(1000)]
        )
    )
    assert (
        shuffled_bytes(lambda: cut_lineage(mix_sources(docs_df, queries.MIX_CONFIG)))
        < 1000 * 4000 / 10
    )
