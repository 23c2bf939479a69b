import random

import pytest

from firstlight.operators.dedup import first_per_key, last_per_key
from firstlight.operators.first_seen import get_first_seen_rows
from tests.support.compare import sorted_tuples
from tests.support.tables import make_df

ROWS = "pt string, id int, oem string, serial string"
KEYS = "oem string, serial string"
KEY, ORDER = ["oem", "serial"], ["pt", "id"]


def reference_first_seen(rows: list[tuple], history: list[tuple]) -> list[int]:
    seen_keys, first_seen_ids = set(history), []
    for day in sorted({row[0] for row in rows}):
        first_id_by_key = {}
        for _, row_id, *key in sorted(row for row in rows if row[0] == day):
            if None in key or tuple(key) not in seen_keys:
                first_id_by_key.setdefault(tuple(key), row_id)
        seen_keys.update(first_id_by_key)
        first_seen_ids += first_id_by_key.values()
    return sorted(first_seen_ids)


@pytest.mark.parametrize("seed", range(4))
def test_single_pass_matches_incremental_daily_runs(spark, seed):
    choose = random.Random(seed).choice

    def make_random_key() -> tuple:
        return choose(["a", "A", "", None]), choose([*"abcdefgh", "", None])

    rows = [(choose("12345"), row_id, *make_random_key()) for row_id in range(150)]
    history = [make_random_key() for _ in range(15)]
    with_duplicates_df = make_df(spark, ROWS, rows + rows[::7]).repartition(1 + seed)
    first_seen_df = get_first_seen_rows(
        with_duplicates_df, make_df(spark, KEYS, history * 2), KEY, ORDER
    )
    assert sorted(row.id for row in first_seen_df.collect()) == reference_first_seen(
        rows, history
    )


def test_composite_keys_with_different_field_boundaries_do_not_collide(spark):
    # Synthetic keys containing the markers used to pack text columns.
    keys = [
        ("a\x1fb", "c"),
        ("a", "b\x1fc"),
        ("a", "\x1e"),
        ("a", None),
        ("a", ""),
        ("", "a"),
    ]
    rows = [("1", row_id, *key) for row_id, key in enumerate(keys)]
    first_seen_df = get_first_seen_rows(
        make_df(spark, ROWS, rows), make_df(spark, KEYS, keys[:1]), KEY, ORDER
    )
    assert sorted_tuples(first_seen_df.select(*ORDER, *KEY)) == rows[1:]


def test_deduplication_preserves_entire_row_including_nulls(spark):
    rows = [("k", 2, "late"), ("k", 1, None), (None, 4, None), (None, 3, "early")]
    df = make_df(spark, "key string, position int, value string", rows)
    assert sorted_tuples(first_per_key(df, ["key"], ["position"])) == [rows[3], rows[1]]
    assert sorted_tuples(last_per_key(df, ["key"], ["position"])) == [rows[2], rows[0]]
