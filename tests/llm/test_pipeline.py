from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from firstlight.llm import bpe, queries
from firstlight.llm.__main__ import parse_arguments
from tests.llm.support import (
    row_multiset,
    make_documents,
    make_edge_case_rows,
    prose,
    write_table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def no_documents_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("no-documents")
    write_table(
        spark.createDataFrame([], "page_id long, url string, html string"),
        input_dir,
        "pages",
    )
    write_table(
        spark.createDataFrame([], "vec_id long, embedding array<float>"),
        input_dir,
        "embeddings",
    )
    return write_table(make_documents(spark, []), input_dir)


@pytest.mark.parametrize("inputs", ["no_documents_dir"])
@pytest.mark.parametrize("job", [*queries.REPORTS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(results, job, inputs):
    assert results(job, inputs).num_rows == 0


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(i, prose(i, 80), "en", f"source{i % 4}") for i in range(100, 200)]
    long_text = prose("original", 3000)
    injected_rows = [
        (200, clean_rows[0][1]),
        (201, long_text),
        (202, long_text + " th"),
        (203, long_text.upper()),
    ]
    injected_rows.append((204, "?!"))
    docs_df = with_clashing_columns(
        make_documents(spark, [*clean_rows, *injected_rows, *make_edge_case_rows()])
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    *selection_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in selection_stages:
        write_table(stage(spark, docs_df, str(tmp_path)), tmp_path, name)
        docs_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids = ids_by_stage

    assert set(range(100, 204)) <= set(filtered_ids) and not {1, 2, 3, 7, 204} & set(
        filtered_ids
    )
    assert filtered_ids - exact_deduped_ids == {100: 1, 4: 2}
    assert exact_deduped_ids - near_deduped_ids == {202: 1, 203: 1}
    assert (
        set(mixed_ids) <= set(near_deduped_ids)
        and max(mixed_ids[i] for i in range(101, 202)) == 2
    )

    tokenizer = Tokenizer.from_file(str(bpe.get_tokenizer_path()))
    assert row_multiset(
        tokenize(spark, docs_df, str(tmp_path)), "doc_id", "n_tokens"
    ) == Counter(
        (row.doc_id, len(tokenizer.encode(row.text).ids)) for row in docs_df.collect()
    )


def test_cli_resolves_each_report_by_name():
    for report in queries.REPORTS:
        assert (
            parse_arguments([report.__name__, "--inputs", "a", "--output", "b"]).report
            is report
        )
