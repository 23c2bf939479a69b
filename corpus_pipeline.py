"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the columns of `docs`, including extra ones. Null text is treated as empty, null
ids and sources are treated as regular values, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.llm import bpe
from firstlight.llm.corpus import read_repartitioned
from firstlight.llm.exact_dedup import deduplicate_exact
from firstlight.llm.language import filter_by_language
from firstlight.llm.language_model import train_language_model
from firstlight.llm.mixing import mix_sources
from firstlight.llm.queries import MIX_CONFIG, TEXT_DEDUP_METHOD
from firstlight.llm.simhash import deduplicate_near
from firstlight.storage.scratch import cut_lineage, staging


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text matches any language present in the `lang` column of `docs`.

    A document's own label may be null or wrong. Texts without letters are always dropped. If no
    document is labelled, there is no training data and all remaining documents are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest `doc_id`."""
    return deduplicate_exact(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster of similar SimHash fingerprints."""
    return deduplicate_near(docs, TEXT_DEDUP_METHOD)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return mix_sources(docs, MIX_CONFIG)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `packed_ids`, with SHA-256 hashes of the ids and the decoded text."""
    return bpe.round_trip(docs, bpe.get_tokenizer_path()).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix),
    ("bpe_encode_decode", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table; each reads its input from materialized Parquet."""
    _, final_stage = STAGES[-1]
    return final_stage(
        spark, _materialize_stages(spark, sf_dir, len(STAGES) - 1, cut_lineage), sf_dir
    )


def _materialize_stages(
    spark: SparkSession,
    sf_dir: str,
    num_stages: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run the first `num_stages` stages, deleting each staged result once the next is written."""
    if not num_stages:
        return read_repartitioned(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    with staging(spark) as materialize_temp:
        return materialize(
            stage(
                spark,
                _materialize_stages(spark, sf_dir, num_stages - 1, materialize_temp),
                sf_dir,
            )
        )
