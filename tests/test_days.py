import pytest

from firstlight.days import (
    add_days,
    day_range,
    batch_days_by_size,
    batch_days_by_count,
    valid_day,
)


@pytest.mark.parametrize(
    "text", ["20170207", "2017-2-7", "2017-02-30", "2017-W06-2", "../x", ""]
)
def test_rejects_invalid_or_non_canonical_dates(text):
    with pytest.raises(ValueError):
        valid_day(text)


def test_ranges_cross_months_and_leap_days():
    assert day_range("2016-02-28", "2016-03-01") == [
        "2016-02-28",
        "2016-02-29",
        "2016-03-01",
    ]
    assert day_range("2017-02-08", "2017-02-07") == []
    assert add_days("2017-01-01", -1) == "2016-12-31"


def test_batching_by_count_covers_each_day_once():
    assert batch_days_by_count(list("abcde"), 2) == [["a", "b"], ["c", "d"], ["e"]]
    with pytest.raises(ValueError):
        batch_days_by_count(["a"], 0)


def test_batching_by_size_covers_each_day_once_and_isolates_oversized_days():
    sizes = {"a": 2, "b": 3, "d": 9, "f": 4, "g": 2}
    assert batch_days_by_size(list("abcdefg"), sizes, 5) == [
        ["a", "b", "c"],
        ["d"],
        ["e", "f"],
        ["g"],
    ]
    assert batch_days_by_size([], sizes, 5) == []
