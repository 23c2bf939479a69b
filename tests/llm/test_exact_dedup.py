from collections import Counter

import duckdb
from pyspark.sql import functions as F

from firstlight.llm import queries
from firstlight.llm.exact_dedup import (
    deduplicate_exact,
    mark_exact_duplicates,
    build_duplicate_hash_filter,
)
from firstlight.operators.key_filter import MAX_BYTES_SETTING
from tests.llm.support import row_multiset, make_numbered_documents


def test_query_matches_reference_sql(spark, corpus_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_dir}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = conn.sql(queries.EXACT_DUPLICATES_SQL)
    result_df = queries.exact_duplicates(spark, corpus_dir)
    assert result_df.columns == expected.columns
    assert row_multiset(result_df, "*") == Counter(expected.fetchall())


def test_keeps_one_row_per_text_and_preserves_columns(corpus, corpus_rows):
    ids_by_text = {}
    for doc_id, text, *_ in corpus_rows:
        ids_by_text.setdefault(text or "", []).extend(
            [] if doc_id is None else [doc_id]
        )
    deduped_df = deduplicate_exact(corpus)
    assert deduped_df.dtypes == corpus.dtypes
    rows = deduped_df.collect()
    assert Counter((r.text or "", r.doc_id) for r in rows) == Counter(
        (text, max(doc_ids, default=None)) for text, doc_ids in ids_by_text.items()
    )
    assert {row.digest for row in rows} == {"given digest"}
    repartitioned_result_df = deduplicate_exact(corpus.repartition(5))
    assert row_multiset(repartitioned_result_df, "doc_id", "source") == Counter(
        (r.doc_id, r.source) for r in rows
    )


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    duplicates_df = spark.range(1000).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") % 7))
    )
    df = spark.range(50_000).union(duplicates_df.select("id"))
    is_candidate = build_duplicate_hash_filter(df, F.xxhash64("id")).might_contain(
        F.xxhash64("id")
    )
    candidate_ids = {
        row.id for row in spark.range(50_000).where(is_candidate).collect()
    }
    assert candidate_ids >= set(range(1000))
    assert len(candidate_ids) < 1000 + 0.05 * 49_000


def test_marks_duplicates_with_saturated_filter_and_hot_key(spark, configure):
    configure({MAX_BYTES_SETTING: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = ["hot" if i % 3 == 0 else f"text {i // 2}" for i in range(900)]
    marked_df = mark_exact_duplicates(make_numbered_documents(spark, texts))
    max_id_by_text = {text: i for i, text in enumerate(texts)}
    group_sizes = Counter(texts)
    assert row_multiset(marked_df, "doc_id", "keep_id", "group_size") == Counter(
        (i, max_id_by_text[text], group_sizes[text]) for i, text in enumerate(texts)
    )
