"""Corpus readers and the row conventions shared by all operators.

Null text is treated as empty. `doc_id` is passed through but never assumed to be non-null or unique,
so results are joined back to rows by content. Operators that report on documents return one row per
input row and ignore columns they don't reference. Operators that filter documents return all input
columns unchanged, regardless of their names.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.operators.dedup import last_per_key
from firstlight.storage.filesystem import resolve_hadoop_path

# Spark's minimum file split size, even though a split this size can take seconds to process.
_MIN_SPLIT_BYTES = 4 << 20

BATCH_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if it's too small to use all cores."""
    fs, path = resolve_hadoop_path(spark, f"{data_dir}/{table_name}.parquet")
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    num_splits = fs.getContentSummary(path).getLength() // _MIN_SPLIT_BYTES
    return df.repartition(parallelism) if 0 < num_splits < parallelism else df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already sets a limit.

    By default, batches of text can reach 64 MB. Each task holds several copies of a batch off-heap,
    where it can't spill, and the executor and its workers retain that memory afterwards.
    Spark reads the limit only at execution time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select("doc_id", text_or_empty().alias("text"))


def text_key() -> Column:
    """Return a 96-bit hash of the text as a join key that is cheap to recompute."""
    text = text_or_empty()
    return F.struct(
        F.xxhash64(text).alias("hash"), F.crc32(text.cast("binary")).alias("check")
    )


def select_preserving_schema(
    docs: DataFrame,
    input_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to `docs` and return the resulting rows with the original columns.

    Columns outside `input_cols` are temporarily aliased to avoid collisions with any it adds.
    """
    aliases = [
        name if name in input_cols else f"_given{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def get_last_document_per_group(
    docs: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `doc_id` in each group, breaking ties deterministically."""
    metadata_json = F.to_json(
        F.struct(*(name for name in docs.columns if name != "text"))
    )
    with_tiebreaker = docs.withColumn(
        "_tie", F.xxhash64(metadata_json, text_or_empty(), F.isnull("text"))
    )
    return last_per_key(with_tiebreaker, group_cols, ["doc_id", "_tie"]).drop("_tie")
