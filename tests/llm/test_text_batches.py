"""Tests for the size of the Arrow batches of text sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.accumulators import Accumulator, AddingAccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm import bpe
from firstlight.llm.language import extract_document_signals, identify_languages
from firstlight.llm.language_model import train_language_model
from firstlight.llm.simhash import mark_near_copies
from tests.llm.support import make_numbered_documents, prose, write_table

MEGABYTE = 1 << 20
TEXTS = [prose(seed, 100) * 50 for seed in range(200)]


@pytest.fixture(scope="module")
def long_texts_dir(spark, tmp_path_factory) -> str:
    return write_table(
        make_numbered_documents(spark, TEXTS).coalesce(1),
        tmp_path_factory.mktemp("long-texts"),
    )


@pytest.fixture
def long_texts(spark, long_texts_dir) -> DataFrame:
    """Read 6 MB of text as one partition, in a new session that no operator has configured."""
    return spark.newSession().read.parquet(f"{long_texts_dir}/documents.parquet")


@pytest.fixture
def batch_sizes(spark, monkeypatch) -> Accumulator:
    """Record the size in bytes of every Arrow batch that Spark passes to a Python function."""
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    dataframe_cls = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = dataframe_cls.mapInArrow

    def record_size(batch):
        sizes.add([batch.nbytes])
        return batch

    def arrow_udf_spy(return_type):
        def decorator(func):
            def wrapper(values: pa.Array) -> pa.Array:
                return func(record_size(values))

            return arrow_udf(wrapper, return_type)

        return decorator

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(record_size, batches)), schema)

    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return sizes


def identify(docs: DataFrame) -> None:
    model = train_language_model(
        make_numbered_documents(docs.sparkSession.newSession(), [])
    )
    identify_languages(extract_document_signals(docs), ["doc_id"], model)


def tokenise(docs: DataFrame) -> list[str]:
    return [
        row.decoded for row in bpe.round_trip(docs, bpe.get_tokenizer_path()).collect()
    ]


@pytest.mark.parametrize("step", [identify, mark_near_copies, tokenise])
def test_all_texts_are_sent_in_batches_of_about_one_megabyte(
    long_texts, batch_sizes, step
):
    step(long_texts)
    assert sum(batch_sizes.value) >= sum(map(len, TEXTS)) > 5 * MEGABYTE
    assert max(batch_sizes.value) < 1.1 * MEGABYTE


def test_training_sample_is_sent_in_batches_of_about_one_megabyte(
    long_texts, batch_sizes
):
    train_language_model(long_texts)
    assert sum(batch_sizes.value) > 5 * MEGABYTE
    assert max(batch_sizes.value) < 1.1 * MEGABYTE


def test_session_batch_size_overrides_default(long_texts, batch_sizes):
    long_texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "3m")
    assert tokenise(long_texts) == TEXTS
    assert 2.9 * MEGABYTE < max(batch_sizes.value) < 3.1 * MEGABYTE


def test_text_exceeding_batch_size_is_not_split(spark):
    texts = ["before", " ".join(TEXTS[:100]), "after"]
    assert len(texts[1]) > 2 * MEGABYTE
    assert (
        tokenise(make_numbered_documents(spark.newSession(), texts).coalesce(1))
        == texts
    )
