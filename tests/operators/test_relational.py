"""Tests for unions, joins, dictionary lookups, ranks and sequences."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from firstlight.operators.calendar import fill_missing_days
from firstlight.operators.columns import (
    MissingColumnsError,
    require_columns,
    union_common_columns,
)
from firstlight.operators.dictionary import (
    apply_corrections,
    get_latest_entries,
    look_up,
)
from firstlight.operators.joins import join_groups, join_many_to_one
from firstlight.operators.ranking import with_rank, with_share
from firstlight.operators.sequences import id_range_bucket, with_previous_value
from tests.support.compare import sorted_tuples
from tests.support.tables import make_df

DICTIONARY_SCHEMA = "line_no bigint, dict_key string, dict_value string"


@pytest.fixture
def numbered(spark):
    choose = random.Random(0).choice
    rows = [
        (choose(["a", "a", "b", None]), n, choose([None, 1, 2, 3, 5]))
        for n in range(-60, 60)
    ]
    return make_df(spark, "key string, id bigint, amount bigint", rows)


def test_union_keeps_common_columns_and_all_rows(spark):
    left_df = make_df(spark, "a int, b int, only_here int", [(1, 2, 0), (1, 2, 0)])
    right_df = make_df(spark, "b int, a int, only_there int", [(4, 3, 0)])
    union_df = union_common_columns([left_df, right_df])
    assert (union_df.columns, sorted_tuples(union_df)) == (
        ["a", "b"],
        [(1, 2), (1, 2), (3, 4)],
    )


def test_require_columns_error_lists_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="feed x lacks required columns: b, c"
    ):
        require_columns(make_df(spark, "a int", []), "cab", "feed x")


def test_null_keys_match_only_in_join_groups(spark):
    left_df = make_df(spark, "key string", [("a",), ("a",), (None,)])
    right_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert sorted_tuples(join_many_to_one(left_df, right_df, ["key"])) == [
        ("a", 1),
        ("a", 1),
    ]
    assert sorted_tuples(join_groups(left_df, right_df, ["key"])) == [
        (None, 2),
        ("a", 1),
        ("a", 1),
    ]


def test_get_latest_entries_returns_last_line_per_key(spark):
    entries_df = make_df(
        spark,
        DICTIONARY_SCHEMA,
        [(3, "a", None), (2, "a", "new"), (1, "a", "old"), (4, None, "x")],
    )
    assert sorted_tuples(get_latest_entries(entries_df)) == [("a", "new")]
    assert sorted_tuples(get_latest_entries(entries_df, keep_null_values=True)) == [
        ("a", None)
    ]


def test_unmatched_keys_keep_their_rows_and_values(spark):
    entries_df = make_df(spark, DICTIONARY_SCHEMA, [(1, "a", "")])
    df = make_df(
        spark, "code string, name string", [(None, "own"), ("A", "own"), ("a", "own")]
    )
    corrected_df = apply_corrections(df, entries_df, "code", "name")
    assert sorted_tuples(corrected_df) == [(None, "own"), ("A", "own"), ("a", "")]
    assert [
        row[2] for row in sorted_tuples(look_up(df, entries_df, "code", "listed"))
    ] == [None, None, ""]


@pytest.mark.parametrize("within", [[], ["key"]])
def test_ranks_and_shares_match_builtin_window_functions(numbered, within):
    df = numbered.dropna(subset="amount")
    window = Window.partitionBy(*within)
    expected_df = df.select(
        "*",
        F.rank().over(window.orderBy(F.desc("amount"))),
        F.col("amount") / F.sum("amount").over(window),
    )
    ranked_df = with_rank(df, "amount", within, "rank")
    assert sorted_tuples(with_share(ranked_df, "amount", within)) == sorted_tuples(
        expected_df
    )


@pytest.mark.parametrize("bits", [0, 3, 16])
def test_previous_values_match_builtin_lag(numbered, bits):
    expected_df = numbered.select(
        "*", F.lag("amount").over(Window.partitionBy("key").orderBy("id"))
    )
    actual_df = with_previous_value(
        numbered, "amount", ["key"], ["id"], id_range_bucket(["id"], bits)
    )
    assert sorted_tuples(actual_df) == sorted_tuples(expected_df)


def test_missing_days_are_filled_from_fixed_or_per_key_start(spark):
    counts_df = make_df(
        spark, "key string, day int, n int", [("a", 2, 7), ("a", 4, 1), ("a", 9, 5)]
    )
    filled_rows = sorted_tuples(
        fill_missing_days(counts_df, ["key"], F.lit(1), F.lit(5))
    )
    assert filled_rows == [
        ("a", 1, 0),
        ("a", 2, 7),
        ("a", 3, 0),
        ("a", 4, 1),
        ("a", 5, 0),
    ]
    assert (
        sorted_tuples(fill_missing_days(counts_df, ["key"], None, F.lit(5)))
        == filled_rows[1:]
    )
