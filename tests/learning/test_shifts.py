import math
import random
from itertools import product

import pytest

from firstlight.learning.shifts import (
    REMAINDER_LABEL,
    explain_activation_shifts,
    explain_shifts,
)
from firstlight.plans.expected_sql import DAILY_COUNTS
from tests.support.compare import run_sql
from tests.support.tables import make_df

SCHEMA = "pt string, oem string, country string, release string, imei_sum bigint"
DIMENSIONS = ["oem", "country", "release"]
DAYS = ["2017-02-07", "2017-02-08", "2017-02-09", "2017-02-10"]


def format_conditions(columns, values) -> list[str]:
    return [
        f"{name} is null" if value is None else f"{name}={value}"
        for name, value in zip(columns, values)
    ]


def g_statistic(table: list[list[int]]) -> float:
    total = sum(map(sum, table))
    return 2 * sum(
        count * math.log(count * total / (sum(row) * sum(column)))
        for row in table
        for count, column in zip(row, zip(*table))
        if count
    )


def reference_search(rows: list[tuple], previous_day: str, day: str) -> list[tuple]:
    """Run the greedy segment search in pure Python, evaluating every condition on every row."""

    def filter_rows(segment: tuple) -> list[tuple]:
        return [
            row
            for row in rows
            if set(segment) <= set(format_conditions(DIMENSIONS, row[1:]))
        ]

    def sum_by_day(segment: tuple) -> list[int]:
        return [
            sum(row[-1] for row in filter_rows(segment) if row[0] == pt)
            for pt in (day, previous_day)
        ]

    def score(segment: tuple) -> float:
        (curr, prev), (curr_total, prev_total) = sum_by_day(segment), sum_by_day(())
        excess = (
            curr
            - prev
            - (curr_total - prev_total) * (curr + prev) / (curr_total + prev_total)
        )
        return round(math.copysign(1, curr_total - prev_total) * excess, 6)

    def is_improvement(parent: tuple, child: tuple) -> bool:
        table = [
            sum_by_day(child),
            [
                total - count
                for total, count in zip(sum_by_day(parent), sum_by_day(child))
            ],
        ]
        return score(child) > score(parent) and (
            not parent or g_statistic(table) >= 10.83
        )

    conditions = sorted(
        {cond for row in rows for cond in format_conditions(DIMENSIONS, row[1:])}
    )
    selected = []
    for _ in range(3):
        best = ()
        while candidates := [
            (*best, cond) for cond in conditions if is_improvement(best, (*best, cond))
        ]:
            best = max(candidates, key=score)
        if best:
            selected.append(
                (day, " & ".join(best), *sum_by_day(best), pytest.approx(score(best)))
            )
            rows = [row for row in rows if row not in filter_rows(best)]
    return [*selected, (day, REMAINDER_LABEL, *sum_by_day(()), 0)]


def run_explain_shifts(spark, rows: list[tuple]) -> list:
    return sorted(
        explain_shifts(make_df(spark, SCHEMA, rows), DIMENSIONS, ["imei_sum"]).collect()
    )


def test_search_matches_reference_and_detects_injected_spike(spark):
    rng = random.Random(0)
    rows = [
        (day, oem, country, release, rng.randrange(2 if oem == "rare" else 200))
        for day, oem, country, release in product(
            DAYS, [*"abc", "rare"], ["x", "", None], "123"
        )
    ]
    rows += [(DAYS[2], "b", None, release, 2000) for release in "123"]
    result = run_explain_shifts(spark, rows)
    expected = [
        row
        for day_pair in zip(DAYS, DAYS[1:])
        for row in reference_search(rows, *day_pair)
    ]
    actual = [
        (r.pt, r.segment, r.activations, r.activations_before, r.score) for r in result
    ]
    assert actual == expected
    top_segments = {
        row.pt: set(row.segment.split(" & ")) for row in result if row.segment_rank == 1
    }
    assert (
        top_segments[DAYS[2]] == top_segments[DAYS[3]] == {"oem=b", "country is null"}
    )


def test_detects_nested_and_small_shifts_and_emits_row_for_unchanged_day(spark):
    rows = [(*group, 1_200_000) for group in product(DAYS, "abc", "xyz", "123")]
    rows += [(day, "b", "y", "3", 500_000) for day in DAYS[1:]]
    rows += [(day, "new", "x", "1", 300_000) for day in DAYS[2:]]
    assert [
        (r.pt, set(r.segment.split(" & ")), r.change)
        for r in run_explain_shifts(spark, rows)
    ] == [
        (DAYS[1], {"oem=b", "country=y", "release=3"}, 500_000),
        (DAYS[1], {REMAINDER_LABEL}, 0),
        (DAYS[2], {"oem=new"}, 300_000),
        (DAYS[2], {REMAINDER_LABEL}, 0),
        (DAYS[3], {REMAINDER_LABEL}, 0),
    ]


def test_top_segment_activations_match_daily_counts(spark, awkward_dir):
    daily_counts = run_sql(awkward_dir, DAILY_COUNTS).to_pylist()
    top_segments = (
        explain_activation_shifts(spark, awkward_dir)
        .where("segment_rank = 1")
        .collect()
    )
    assert {row.measure for row in top_segments} == {"imei_sum", "mid_sum"}
    for row in top_segments:
        conditions = {f"pt={row.pt}", *row.segment.split(" & ")}
        matches = [
            record
            for record in daily_counts
            if conditions <= set(format_conditions(record, record.values()))
        ]
        assert row.activations == sum(record[row.measure] for record in matches)
