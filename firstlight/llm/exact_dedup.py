"""Exact deduplication using a two-pass Bloom filter.

The first pass builds a Bloom filter from the bits that the text hashes set more than once. The
second pass tests every row against it. Rows that don't match are guaranteed unique and skip the
shuffle; only the remaining candidates are shuffled and compared by SHA-256.

Texts must match exactly, with null treated as empty. The row with the largest `doc_id` is kept,
and a null `doc_id` sorts lowest. Empty input gives empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.llm.corpus import (
    get_last_document_per_group,
    select_preserving_schema,
    text_or_empty,
)
from firstlight.operators.joins import join_salted
from firstlight.operators.key_filter import (
    BITS_PER_KEY,
    KeyFilter,
    key_mask,
    required_word_count,
)
from firstlight.storage.scratch import cut_lineage


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return (`doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`) for each row of `docs`.

    Rows with the same ID and text all count towards `group_size` and get the same `kept` value.
    """
    hashed = cut_lineage(docs.select("doc_id", _text_hash().alias("hash"), _digest()))
    is_candidate = build_duplicate_hash_filter(hashed, F.col("hash")).might_contain(
        F.col("hash")
    )
    candidates = hashed.where(is_candidate)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_docs = hashed.where(~is_candidate).selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    return unique_docs.unionByName(join_salted(candidates, groups, ["digest"])).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_exact(docs: DataFrame) -> DataFrame:
    """Return exactly one row per distinct text, even if several rows share the largest `doc_id`."""

    def deduplicate(df: DataFrame) -> DataFrame:
        is_candidate = build_duplicate_hash_filter(df, _text_hash()).might_contain(
            _text_hash()
        )
        deduplicated = get_last_document_per_group(
            df.where(is_candidate).select("*", _digest()), ["digest"]
        )
        return df.where(~is_candidate).unionByName(deduplicated.drop("digest"))

    return select_preserving_schema(docs, ["doc_id", "text"], deduplicate)


def build_duplicate_hash_filter(df: DataFrame, key_hash: Column) -> KeyFilter:
    """Build a Bloom filter that matches every duplicate hash in `df`, with few false positives.

    Each filter word is computed from an OR, an XOR and a count, which allow map-side aggregation.
    A bit in the OR but not in the XOR was set at least twice. If the count shows that any bit was
    set more than twice, all of the word's set bits are treated as duplicates. Only words with enough
    such bits for a key are kept, so the filter scales with the duplicates rather than the corpus.
    """
    num_words = required_word_count(df.count())
    words = (
        df.select(key_hash.alias("hash"))
        .select(F.col("hash").bitwiseAND(num_words - 1), key_mask(F.col("hash")))
        .toDF("index", "mask")
        .groupBy("index")
        .agg(
            F.bit_or("mask").alias("any"),
            F.bit_xor("mask").alias("odd"),
            F.count("*").alias("n"),
        )
    )
    even_count_bits = F.col("any").bitwiseXOR(F.col("odd"))
    at_most_twice = (
        F.bit_count("odd") + 2 * F.bit_count(even_count_bits)
        == F.col("n") * BITS_PER_KEY
    )
    word = F.when(at_most_twice, even_count_bits).otherwise(F.col("any")).alias("word")
    duplicate_words = cut_lineage(
        words.select("index", word).where(F.bit_count("word") >= BITS_PER_KEY)
    )
    num_duplicate_words = duplicate_words.count()
    # A word retained in full holds the bits of several keys, so oversize to keep collisions rare.
    return KeyFilter.folded(
        duplicate_words,
        num_duplicate_words,
        min(num_words, required_word_count(8 * num_duplicate_words)),
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
