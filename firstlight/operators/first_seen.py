"""Find the first occurrence of each previously unseen key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.operators.dedup import pack_rows
from firstlight.operators.folding import pack_text_columns, unpack_text_columns


def has_null(key_cols: Sequence[str]) -> Column:
    return reduce(or_, (F.isnull(name) for name in key_cols))


def get_first_seen_rows(
    df: DataFrame,
    history_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    day_col: str = "pt",
) -> DataFrame:
    """Return the first row, by `order_cols`, of each key that is not in `history_df`.

    `df` may span any number of days; `order_cols` must start with `day_col`. The result is the same
    as processing one day at a time and appending each day's keys to the history. A key containing a
    null never matches the history, so it counts as new once on every day it appears.

    This performs an anti join and deduplication in a single shuffle: history keys are grouped
    together with the input rows, and groups containing one are dropped. Partial aggregation reduces
    each key to one row per task, so skew on either side is harmless. When checking a few days
    against a long history, first narrow the history with `prefilter_by_keys`.

    String key columns are packed into one, which is cheap to sort and compresses well once sorted.
    """
    string_cols = {
        name
        for name, dtype in set(df.dtypes) & set(history_df.dtypes)
        if dtype == "string"
    }
    cols_to_pack = [
        name for name in key_cols if name in string_cols and name not in order_cols
    ]
    packed_df = pack_text_columns(
        df.withColumn("_only_on", F.when(has_null(key_cols), F.col(day_col))),
        cols_to_pack,
    )
    history_keys_df = pack_text_columns(
        history_df.select(*key_cols).dropna(), cols_to_pack
    )
    group_cols = [*history_keys_df.columns, "_only_on"]
    first_row = F.min_by("_row", "_order")
    grouped_df = (
        pack_rows(packed_df, group_cols, order_cols)
        .unionByName(history_keys_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(first_row.alias("_first"), F.some(F.isnull("_order")).alias("_in_history"))
    )
    return unpack_text_columns(
        grouped_df.where(~F.col("_in_history")), cols_to_pack
    ).select(*key_cols, "_first.*")
