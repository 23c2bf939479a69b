"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.operators.columns import pack_struct
from firstlight.operators.day_layout import DayPartitioning
from firstlight.operators.dedup import first_per_key
from firstlight.operators.folding import pack_text_columns, unpack_text_columns
from firstlight.operators.key_filter import KeyFilter

# Number of hash buckets that rows are counted in to detect hot keys.
_KEY_BUCKETS = 1 << 14

# Buckets with a smaller share of the rows are left to adaptive query execution (AQE).
_MIN_HOT_KEY_SHARE = 0.002


def join_many_to_one(
    many: DataFrame, one: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `many` to a DataFrame with one row per key. Null keys never match.

    AQE splits a skewed partition across tasks, but only if both join inputs come directly from a
    shuffle. A side that was just deduplicated does not: its aggregate would run in the join's
    stage and pin the hot key to one task. Adding the key hash to the join key forces a separate
    shuffle for that side and gives the sort a prefix that rarely ties.

    No broadcast hint is set. Spark broadcasts `one` if its measured size is small enough.
    """
    key_hash = F.xxhash64(*on)
    left_df, right_df = (df.withColumn("_key_hash", key_hash) for df in (many, one))
    return left_df.join(right_df, ["_key_hash", *on], how).drop("_key_hash")


def join_salted(
    many: DataFrame, one: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_many_to_one`, detecting hot keys and salting them across several tasks.

    AQE measures skew in compressed bytes, so it underestimates keys with near-identical rows. A
    subquery therefore counts the keys of `many`, which should be deterministic and cheap to read
    twice. Only the rows of `one` that share a hash bucket with a hot key are replicated.
    """
    salted_df, replicated_df = _apply_salt(many, one, _salt_count(many, on))
    return join_many_to_one(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def join_first_by_day(
    many: DataFrame, lookup_df: DataFrame, on: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Inner-join `many` to the first `lookup_df` row per key by `order_cols`. `on` must include `pt`.

    Each side is shuffled once, with its string columns packed, into single-day partitions of bounded
    size, so the result is ready for a day-partitioned write. Hot keys are salted as in `join_salted`.
    """
    partitioning = DayPartitioning.of(many)
    salted_key = [*on, "_salt"]
    output_cols = [
        *many.columns,
        *(name for name in lookup_df.columns if name not in (*on, *order_cols)),
    ]
    left_text_cols, right_text_cols = (
        [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name not in (*on, *order_cols)
        ]
        for df in (many, lookup_df)
    )
    num_salts = _salt_count(many.select(*on).union(lookup_df.select(*on)), on)
    hot_df = first_per_key(lookup_df.where(num_salts > 1), on, order_cols)
    many, lookup_df = _apply_salt(
        many, lookup_df.where(num_salts == 1).unionByName(hot_df), num_salts
    )
    left_df = partitioning.deal(
        pack_text_columns(many.dropna(subset=on), left_text_cols), salted_key
    )
    right_df = partitioning.deal(
        pack_text_columns(lookup_df.dropna(subset=on), right_text_cols), salted_key
    )
    deduped_df = unpack_text_columns(
        first_per_key(right_df, ["_task", *salted_key], order_cols).drop(*order_cols),
        right_text_cols,
    )
    left_df, deduped_df = (
        df.withColumn("_key_hash", F.xxhash64(*salted_key))
        for df in (left_df, deduped_df)
    )
    joined_df = left_df.join(
        deduped_df.hint("merge"), ["_key_hash", "_task", *salted_key]
    )
    return unpack_text_columns(joined_df, left_text_cols).select(output_cols)


def join_sparse(
    many: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a "left" or "left_anti" join, shuffling only the rows of `many` that may match.

    `lookup_df` must have one row per key and should be materialized. `many` is scanned more than
    once, which for wide rows is far cheaper than shuffling them.
    """
    may_match = KeyFilter.of(lookup_df, F.xxhash64(*on)).might_contain(F.xxhash64(*on))
    joined_df = join_salted(many.where(may_match), lookup_df, on, how)
    return joined_df.unionByName(many.where(~may_match), allowMissingColumns=True)


def join_groups(
    many: DataFrame, one: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe `join_many_to_one` on grouping columns, so that null matches null."""
    group_key = pack_struct(on)
    left_df = many.withColumn("_group", group_key)
    right_df = one.withColumn("_group", group_key).drop(*on)
    return join_many_to_one(left_df, right_df, ["_group"], how).drop("_group")


def with_match_flag(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean `flag_col`, indicating whether the row's join key exists in `other_df`."""
    keys_df = other_df.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return join_many_to_one(df, keys_df, on, "left").fillna({flag_col: False})


def _salt_count(df: DataFrame, on: Sequence[str]) -> Column:
    """Return the number of salt values for a row's key: 1 unless its bucket is hot in `df`."""
    key_bucket = F.pmod(F.xxhash64(*on), F.lit(_KEY_BUCKETS))
    return F.coalesce(
        F.try_element_at(_salt_count_by_key_class(df, key_bucket), key_bucket), F.lit(1)
    )


def _apply_salt(
    many: DataFrame, one: DataFrame, num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    # Salting by input partition id spreads even exact duplicates and is stable across task retries.
    salted_df = many.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = one.withColumn("_salt", num_salts).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salt") - 1))
    )
    return salted_df, replicated_df


def _salt_count_by_key_class(df: DataFrame, key_bucket: Column) -> Column:
    """Map each hot bucket to a salt count that limits each split to a quarter of a partition.

    The map has at most 1 / `_MIN_HOT_KEY_SHARE` entries. It is computed from exact counts, so both
    sides of a join get the same map.
    """
    max_splits = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = max(_MIN_HOT_KEY_SHARE, 1 / max_splits)
    bucket_counts_df = df.groupBy(key_bucket.alias("class")).agg(
        F.count("*").alias("size")
    )
    return (
        bucket_counts_df.selectExpr(
            "collect_list(struct(class, size)) AS classes", "sum(size) AS total"
        )
        .selectExpr(f"""map_from_entries(transform(
            filter(classes, c -> c.size / total > {min_share}),
            c -> struct(c.class, int(ceil(c.size / total * {max_splits})))))""")
        .scalar()
    )
