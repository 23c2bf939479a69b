import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstlight.llm import queries
from firstlight.llm.language import (
    extract_document_signals,
    filter_by_language,
    identify_languages,
    extract_page_signals,
)
from firstlight.llm.language_model import LanguageModel, train_language_model
from tests.llm.support import (
    SYLLABLES,
    row_multiset,
    make_documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id string, url string, html string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Train a model on three synthetic languages that share the word "taxi"."""
    rows = [
        (i, prose(i, 200, lang) + " taxi" * 5, lang)
        for lang in SYLLABLES
        for i in range(20)
    ]
    return train_language_model(make_documents(spark, rows))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    is_held_out = F.xxhash64("text") % 2 == 0
    trained_model = train_language_model(
        docs_df.where(~is_held_out), texts_per_language=40
    )
    predictions_df = identify_languages(
        extract_document_signals(docs_df.where(is_held_out), ["lang"]),
        ["lang"],
        trained_model,
    )
    is_correct = [
        row.accepted and row.language == row.lang for row in predictions_df.collect()
    ]
    assert np.mean(is_correct) >= 0.98


def test_query_covers_all_documents_and_pages(spark, sample_dir):
    result_df = queries.languages(spark, sample_dir)
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert row_multiset(result_df.dropna(subset="doc_id"), "doc_id") == row_multiset(
        docs_df, "doc_id"
    )
    language_in_url = F.col("url").contains(F.format_string("/%s/", "language"))
    assert (
        result_df.join(pages_df, "page_id").where(language_in_url).count()
        >= 0.97 * pages_df.count()
    )


def test_each_signal_determines_language_of_short_texts_only(spark, model):
    pages = [
        (f"de{i}", "http://blog.eins.example/", prose(i, 50, "de")) for i in range(30)
    ]
    pages += [
        (f"en{i}", f"http://site{i}.example/", prose(i, 50, "en")) for i in range(40)
    ]
    pages += [
        (f"es{i}", f"http://sitio{i}.example/", prose(i, 50, "es")) for i in range(30)
    ]
    pages += [
        ("corpus", None, "taxi"),
        ("declared", "http://new.example/", "<HTML class=x LANG='es-MX'>taxi"),
        ("meta", "no address", '<meta http-equiv="Content-Language" content="de">taxi'),
        ("suffix", "https://user@made-up.com.MX:8080/a.de", "taxi"),
        ("host", "http://blog.eins.example/page", "taxi"),
        ("domain", "http://shop.eins.example/", "taxi"),
        ("text", "http://blog.eins.example/", f'<html lang="de">{prose(0, 50, "es")}'),
        (
            "script",
            None,
            f'<script>{prose(0, 500, "de")}</script><p>{prose(0, 20, "es")}',
        ),
    ]
    signals_df = extract_page_signals(
        with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    )
    language_by_page = dict(
        row[:2] for row in identify_languages(signals_df, ["page_id"], model).collect()
    )
    assert [
        language_by_page[page_id] for page_id, *_ in pages[100:]
    ] == "en es de es de de es es".split()


def test_null_empty_and_malformed_pages_are_returned_but_not_accepted(spark, model):
    pages = [
        (None, None, None),
        ("a", "", ""),
        ("a", "", ""),
        ("b", "//", "<" * 100_000),
    ]
    signals_df = extract_page_signals(spark.createDataFrame(pages, PAGES_SCHEMA))
    actual = row_multiset(
        identify_languages(signals_df, ["page_id"], model),
        "page_id",
        "language",
        "accepted",
    )
    assert actual == Counter((page_id, "de", False) for page_id, *_ in pages)


def test_filter_keeps_only_known_or_requested_languages(spark, model):
    rows = [
        *make_edge_case_rows(),
        (30, "это другой язык", "en", "web"),
        (31, "12 ?! 34", "en", "web"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert row_multiset(filtered_df, "doc_id", "language") == Counter(
        (doc_id, "given language") for doc_id in (None, None, 4, 4, 4, 4, 5, -9)
    )
    assert row_multiset(
        filter_by_language(docs_df, model, wanted=["es"]), "doc_id"
    ) == {(-9,): 1}


def test_training_respects_sample_and_language_limits(spark):
    rows = [(i, f"abc {i}", "many") for i in range(300)] + [
        (0, "xyz", "few"),
        (1, "xyz", None),
    ]
    trained_model = train_language_model(
        make_documents(spark, rows), texts_per_language=25, max_languages=1
    )
    assert trained_model.languages == ("many",)
    assert 25 / 2 < trained_model.counts.sum() / len("abc") <= 25


def test_identifies_and_keeps_all_languages_in_large_label_set(spark):
    # Each synthetic language consists of one unique word.
    words = [
        "".join(random.Random(i).choices(ascii_lowercase, k=20)) for i in range(150)
    ]
    docs_df = make_documents(
        spark, [(i, f"{word} " * 30, f"x{i:03d}") for i, word in enumerate(words)]
    )
    trained_model = train_language_model(docs_df)
    predictions_df = identify_languages(
        extract_document_signals(docs_df), ["doc_id"], trained_model
    )
    expected = Counter((i, f"x{i:03d}", True) for i in range(150))
    assert row_multiset(predictions_df, "doc_id", "language", "accepted") == expected
    assert filter_by_language(docs_df, trained_model).count() == 150


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = make_documents(
        spark, [(1, "some words", None), (2, "123", None), (3, None, None)]
    )
    assert row_multiset(
        filter_by_language(docs_df, train_language_model(docs_df)), "doc_id"
    ) == {(1,): 1}
