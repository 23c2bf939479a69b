"""A size-bounded Bloom filter that is applied at scan time, before any shuffle.

The low bits of a key's 64-bit hash select a word, and the high bits select one bit in each quarter
of that word. The word count is a power of two, so a filter can be shrunk by OR-ing words together.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 4

# Caps the filter size, since every task receives all of it. The default gives a false positive rate
# under 1% at 32 million keys. More keys raise that rate but never cause false negatives.
MAX_BYTES_SETTING = "spark.firstlight.keyFilter.maxBytes"
_DEFAULT_MAX_BYTES = 64 << 20

_KEYS_PER_WORD = 2
_PAGE_BITS = 12

# At this many keys per word, the false positive rate is 80% and filtering costs more than it saves.
_KEYS_PER_SATURATED_WORD = 48

# Filters up to this size are built in one stage instead of three.
_WORDS_PER_TASK = 1 << 16


def key_mask(key_hash: Column) -> Column:
    """Return the bitmask that a key sets in its word."""
    positions = (
        F.shiftrightunsigned(key_hash, 48 + 4 * quarter).bitwiseAND(15).cast("int")
        + 16 * quarter
        for quarter in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def word_might_contain(word: Column, key_hash: Column) -> Column:
    """Check whether all of a key's bits are set in `word`."""
    return key_mask(key_hash).bitwiseAND(F.bitwise_not(word)) == 0


def required_word_count(num_keys: int) -> int:
    """Return the number of words needed for `num_keys` keys at 32 to 64 bits per key."""
    return 1 << (num_keys // _KEYS_PER_WORD).bit_length()


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of `size` words and `keys` keys, held as an array in the single row of `words`.

    An empty or saturated filter is never built. Its membership test is a literal, which lets Spark
    prune scans that cannot return any rows.
    """

    words: DataFrame
    size: int
    keys: int

    @classmethod
    def of(cls, keys_df: DataFrame, key_hash: Column) -> Self:
        """Build a filter on `key_hash`. `keys_df` is counted eagerly and should be materialized."""
        entries_df = keys_df.select(
            key_hash.alias("index"), key_mask(key_hash).alias("word")
        )
        num_keys = keys_df.count()
        return cls.folded(entries_df, num_keys, required_word_count(num_keys))

    @classmethod
    def folded(cls, entries_df: DataFrame, num_entries: int, target_words: int) -> Self:
        """Downsize a filter of at least `target_words` words, given its (`index`, `word`) entries."""
        spark = entries_df.sparkSession
        max_words = max(
            int(spark.conf.get(MAX_BYTES_SETTING, str(_DEFAULT_MAX_BYTES))) // 8, 1
        )
        size = min(target_words, 1 << (max_words.bit_length() - 1))
        zero_words_df = spark.range(0, size, 1, (size >> 20) + 1).selectExpr(
            "id AS index", "0L AS word"
        )
        entries_df = entries_df.unionByName(zero_words_df)
        if target_words <= _WORDS_PER_TASK:
            entries_df = entries_df.repartition(1)
        pages_df = (
            entries_df.groupBy(F.col("index").bitwiseAND(size - 1).alias("index"))
            .agg(F.bit_or("word").alias("word"))
            .groupBy(F.shiftright("index", _PAGE_BITS).alias("page"))
            .agg(F.expr("sort_array(collect_list(struct(index, word))).word AS words"))
        )
        all_words = F.expr(
            "flatten(sort_array(collect_list(struct(page, words))).words)"
        )
        return cls(pages_df.agg(all_words.alias("words")), size, num_entries)

    @property
    def is_full(self) -> bool:
        return self.keys >= self.size * _KEYS_PER_SATURATED_WORD

    def stored(self, materialize: Callable[[DataFrame], DataFrame]) -> Self:
        """Materialize the filter for reuse across actions."""
        return (
            self
            if self.is_full or not self.keys
            else replace(self, words=materialize(self.words))
        )

    def word_of(self, key_hash: Column) -> Column:
        """Return the word that a key hashes to. Each use sends the filter to the tasks again."""
        return F.get(
            self.words.scalar(), key_hash.bitwiseAND(self.size - 1).cast("int")
        )

    def might_contain(self, key_hash: Column) -> Column:
        """Test a key for membership. False positives are possible; false negatives are not."""
        if self.is_full or not self.keys:
            return F.lit(self.is_full)
        return word_might_contain(self.word_of(key_hash), key_hash)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in the materialized `keys_df`, plus false positives, without a shuffle."""
    return df.where(
        KeyFilter.of(keys_df, F.xxhash64(*key_cols)).might_contain(
            F.xxhash64(*key_cols)
        )
    )
