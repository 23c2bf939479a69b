"""Language identification using naive Bayes over hashed byte trigrams of a text's words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.llm.buffers import flatten_to_bytes
from firstlight.llm.corpus import limit_arrow_batch_size, text_or_empty
from firstlight.operators.dedup import first_per_key

_HASH_BITS = 16
# Bucket 0 is reserved for positions between words and has zero weight.
_NUM_BUCKETS = 2**_HASH_BITS + 1
_PSEUDO_COUNT = 0.1
_WINDOW_BYTES = 1 << 16

# Byte lookup table: lowercases ASCII letters, keeps non-ASCII bytes, maps the rest to 0 (separator).
_LETTERS = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 0
        for byte in range(256)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse matrix of trigram counts, with one row per language and one column per hash bucket.

    `cells` holds the flat indices of the non-zero entries in ascending order, `counts` their values.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    counts: np.ndarray

    def score(self, text: Column) -> Column:
        """Score a whole, non-null text, returning a struct of `log_likelihoods` and `familiarity`.

        `familiarity` is the fraction of the text's trigrams seen in training for the most likely
        language, or 0 if the text has no trigrams.
        """
        bounds = np.searchsorted(
            self.cells, np.arange(1, len(self.languages)) * _NUM_BUCKETS
        )
        weights = list(
            map(
                _compute_bucket_weights,
                np.split(self.cells, bounds),
                np.split(self.counts, bounds),
            )
        )
        seen_bitmap = np.zeros(len(self.languages) * _NUM_BUCKETS // 8 + 1, np.uint8)
        np.bitwise_or.at(
            seen_bitmap, self.cells >> 3, (1 << (self.cells & 7)).astype(np.uint8)
        )

        @F.arrow_udf("log_likelihoods array<double>, familiarity double")
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(weights)))
            bucket_weights = np.zeros(_NUM_BUCKETS, np.float32)
            for rows, starts, buckets in _iter_trigram_windows(texts):
                for language, (seen_buckets, seen_weights, unseen_weight) in enumerate(
                    weights
                ):
                    bucket_weights[1:] = unseen_weight
                    bucket_weights[seen_buckets] = seen_weights
                    scores[rows, language] += np.add.reduceat(
                        bucket_weights[buckets], starts, dtype=float
                    )
            best_language_offsets = scores.argmax(axis=1) * _NUM_BUCKETS
            seen_counts, trigram_counts = np.zeros((2, len(texts)))
            for rows, starts, buckets in _iter_trigram_windows(texts):
                cells = (
                    np.repeat(
                        best_language_offsets[rows],
                        np.diff(starts, append=len(buckets)),
                    )
                    + buckets
                )
                is_seen = seen_bitmap.take(cells >> 3) >> (cells & 7) & 1
                seen_counts[rows] += np.add.reduceat(is_seen, starts, dtype=np.int32)
                trigram_counts[rows] += np.add.reduceat(
                    buckets > 0, starts, dtype=np.int32
                )
            log_likelihoods = pa.FixedSizeListArray.from_arrays(
                scores.ravel(), len(weights)
            )
            return pa.StructArray.from_arrays(
                [
                    log_likelihoods.cast(pa.list_(pa.float64())),
                    pa.array(seen_counts / np.maximum(trigram_counts, 1)),
                ],
                ["log_likelihoods", "familiarity"],
            )

        return score_texts(_pad_text(text))


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    max_languages: int | None = None,
) -> LanguageModel:
    """Train a model on at most `texts_per_language` texts for each value of `lang`.

    Sampling is hash-based, so it is deterministic. Unlabelled rows are ignored. If there are no
    labels, the model has the single language "und" and treats every trigram as seen.
    Set `max_languages` to keep only the most frequent languages.
    """
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    texts_df = texts_df.where(F.col("lang") != "")
    label_counts_df = texts_df.groupBy("lang").count()
    if max_languages is not None:
        label_counts_df = label_counts_df.orderBy(F.desc("count"), "lang").limit(
            max_languages
        )
    label_counts = label_counts_df.collect()
    if not label_counts:
        return LanguageModel(
            ("und",), np.arange(1, _NUM_BUCKETS), np.ones(_NUM_BUCKETS - 1, np.int64)
        )
    languages, text_counts = zip(*sorted(label_counts))
    # Pre-filter to about twice the sample size, then keep one text per sample slot.
    sample_fractions = F.lit([2 * texts_per_language / count for count in text_counts])
    candidates_df = texts_df.select(
        (F.array_position(F.lit(list(languages)), F.col("lang")) - 1)
        .cast("int")
        .alias("language"),
        _pad_text(F.col("text")).alias("text"),
        (F.shiftrightunsigned(F.xxhash64("text"), 32) / float(1 << 32)).alias("draw"),
        F.pmod(F.hash("text"), F.lit(texts_per_language)).alias("place"),
    ).where(F.col("draw") < F.get(sample_fractions, "language"))
    limit_arrow_batch_size(labelled_df.sparkSession)
    cell_counts = (
        first_per_key(candidates_df, ["language", "place"], ["draw"])
        .select("language", "text")
        .mapInArrow(_count_trigrams, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("cell")
    )
    return LanguageModel(
        languages, cell_counts["cell"].to_numpy(), cell_counts["count"].to_numpy()
    )


def _compute_bucket_weights(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.float32]:
    """Return one language's seen buckets, their weights, and the weight for unseen buckets."""
    smoothed = np.append(counts, 0) + _PSEUDO_COUNT
    # Each byte appears in three trigrams, so divide by 3 to count its evidence once.
    weights = (
        np.log(smoothed / (counts.sum() + _PSEUDO_COUNT * _NUM_BUCKETS)) / 3
    ).astype(np.float32)
    return (cells % _NUM_BUCKETS).astype(np.int32), weights[:-1], weights[-1]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            counts = np.zeros(_NUM_BUCKETS, np.int64)
            for _, _, buckets in _iter_trigram_windows(
                batch["text"].filter(languages == language)
            ):
                counts += np.bincount(buckets, minlength=_NUM_BUCKETS)
            seen_buckets = np.flatnonzero(counts[1:]) + 1
            cells = seen_buckets + int(language) * _NUM_BUCKETS
            yield pa.record_batch({"cell": cells, "count": counts[seen_buckets]})


def _pad_text(text: Column) -> Column:
    """Pad both ends with a space so that no text is empty and no trigram spans two texts."""
    return F.concat(F.lit(" "), text, F.lit(" "))


def _iter_trigram_windows(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Iterate over padded texts in fixed-size byte windows, regardless of individual text length.

    Yields the window's row slice, each row's start offset in it, and each byte's trigram bucket.
    """
    data, offsets = flatten_to_bytes(texts)
    for start in range(1, len(data) - 1, _WINDOW_BYTES):
        end = min(start + _WINDOW_BYTES, len(data) - 1)
        letters = _LETTERS.take(data[start - 1 : end + 1])
        trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        hashes = trigrams * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        buckets = ((hashes + 1) * (letters[1:-1] > 0)).astype(np.intp)
        yield rows, np.maximum(offsets[rows] - start, 0), buckets
