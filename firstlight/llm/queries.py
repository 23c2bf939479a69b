"""Report queries that run each operator with production settings over the tables in `data_dir`.

Texts and token IDs are reported as SHA-256 digests to keep the output compact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.llm import bpe, license_rules, secret_scan
from firstlight.llm.corpus import read_repartitioned, read_table, text_or_empty
from firstlight.llm.embedding_dedup import HyperplaneLsh, mark_near_duplicate_vectors
from firstlight.llm.exact_dedup import mark_exact_duplicates
from firstlight.llm.language import (
    extract_document_signals,
    identify_languages,
    extract_page_signals,
)
from firstlight.llm.language_model import train_language_model
from firstlight.llm.license_scan import scan_licenses
from firstlight.llm.mixing import MixConfig, cyclic_weights, plan_mix
from firstlight.llm.pii import ENTITY_KINDS, sanitise
from firstlight.llm.sharding import assign_shards, equal_shard_weights, shard_for_key
from firstlight.llm.simhash import SimHash, mark_near_copies
from firstlight.operators.columns import union_allow_missing

MIX_CONFIG = MixConfig(cyclic_weights([5, 2, 1]), volume=1.5, max_repeats=2)
TEXT_DEDUP_METHOD = SimHash(shingle_words=3, max_distance=3)
EMBEDDING_DEDUP_METHOD = HyperplaneLsh(threshold=0.9)
NUM_SHARDS = 40

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII and quasi-identifier terms in each document."""
    return sanitise(read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        *_span_report_columns([kind.name for kind in ENTITY_KINDS]),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, keyed by `doc_id` or `page_id`."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    signals = union_allow_missing(
        [
            extract_document_signals(read_repartitioned(spark, data_dir, "documents")),
            extract_page_signals(read_repartitioned(spark, data_dir, "pages")),
        ]
    )
    return identify_languages(signals, ["doc_id", "page_id"], model)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return plan_mix(
        read_repartitioned(spark, data_dir, "documents"), MIX_CONFIG
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count, with digests of its token IDs and decoded text."""
    return bpe.round_trip(
        read_repartitioned(spark, data_dir, "documents"), bpe.get_tokenizer_path()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences in each document. The three base rules count even when suppressed."""
    base_ranks = [license_rules.RULES.index(rule) for rule in license_rules.BASE_RULES]
    base_matches = F.filter("matches", lambda match: match["rank"].isin(base_ranks))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return (
        scan_licenses(read_repartitioned(spark, data_dir, "documents"))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").cast("long").alias("first_word"),
            F.array_max("base.start").cast("long").alias("last_word"),
            format_labels(F.col("base.label")).alias("base_labels"),
            format_labels(F.concat("base.label", "detections.label")).alias("labels"),
            F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
        )
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity."""
    return mark_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_DEDUP_METHOD
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passwords, keys and tokens in each document."""
    return secret_scan.scan_secrets(
        read_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *_span_report_columns([rule.kind for rule in secret_scan.BASE_RULES]),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, and its shard if one more shard were added."""
    text_bytes = text_or_empty().cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        # The stored record size is the text plus a 16-byte header.
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(
        records, "doc_id", equal_shard_weights(NUM_SHARDS), ["size", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), equal_shard_weights(NUM_SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    clustered = mark_near_copies(
        read_repartitioned(spark, data_dir, "documents"), TEXT_DEDUP_METHOD
    )
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


REPORTS = (
    personal_data,
    secrets,
    licenses,
    languages,
    exact_duplicates,
    near_duplicates,
    embedding_duplicates,
    source_mix,
    token_round_trip,
    shards,
)


def _span_report_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Summarise `spans`: a count per base kind, a digest of those, and all as "kind:start:end"."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
