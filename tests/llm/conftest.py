import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    write_table,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def corpus_rows(sample_dir) -> list[tuple]:
    """Return (doc_id, text, lang, source) tuples for the sample and edge-case documents."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return [
        (d["doc_id"] + 100, d["text"], d["lang"], d["source"]) for d in sample
    ] + make_edge_case_rows()


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus_rows, tmp_path_factory) -> str:
    df = with_clashing_columns(make_documents(spark, corpus_rows))
    return write_table(df, tmp_path_factory.mktemp("corpus"))


@pytest.fixture
def corpus(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")
