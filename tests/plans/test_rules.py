"""Tests for user-defined cleaning rules."""

import pytest

from firstlight.operators.columns import MissingColumnsError
from firstlight.plans.clean import apply_rules
from tests.support.compare import sorted_tuples
from tests.support.tables import make_df


@pytest.fixture
def rows(spark):
    return make_df(
        spark, "id int, text string", enumerate(["x12y345", "", None, "7\n", "yes"])
    )


@pytest.mark.parametrize(
    "patterns, expected",
    [
        ([r"(\d)\d*"], ["12", "0", "0", "7", "0"]),
        ([r"^\d*"], ["", "", "0", "7", ""]),
        ([r"y.*", r"\d+$"], ["345", "0", "0", "0", "0"]),
    ],
)
def test_each_rule_extracts_entire_first_match(rows, patterns, expected):
    cleaned_df = apply_rules(rows, [("text", pattern) for pattern in patterns])
    assert sorted_tuples(cleaned_df) == list(enumerate(expected))


def test_invalid_rules_are_rejected(rows):
    with pytest.raises(MissingColumnsError, match="colour"):
        apply_rules(rows, [("colour", ".")])
    with pytest.raises(ValueError, match="rule for text has an invalid pattern"):
        apply_rules(rows, [("text", "(")])
    with pytest.raises(ValueError, match="id is int"):
        apply_rules(rows, [("id", ".")])
