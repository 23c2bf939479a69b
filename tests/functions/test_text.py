"""Tests for format rules, carrier codes and identifiers. All values, even garbled ones, are synthetic."""

import pytest

from firstlight.functions.carriers import normalize_carrier_code
from firstlight.functions.formats import (
    FORMAT_RULES,
    extract_ip_prefix,
    apply_format_rule,
)
from firstlight.functions.identifiers import (
    classify_imei,
    normalize_imei_order,
    project_code,
)
from tests.support.compare import evaluate
from tests.support.tables import make_df, make_valid_imei

PLACE_CASES = {
    "青山省": "青山省",
    "a b-c": "a b-c",
    "$1|2": "$1|2",
    "café": "0",
    "��": "0",
}
CLEANING_CASES = {
    "imei": {
        "02:00:0a": "02:00:0a",
        "12 34": "0",
        "12\n": "12",
        "12\r\n": "12",
        "12\n\n": "0",
    },
    "ip": {"999.1.1.1": "999.1.1.1", "1.1.1.1, 2.2.2.2": "0", "::1": "0", "1.1.1": "0"},
    "mac": {"02:00:00:0A:0b:0c\x85": "02:00:00:0A:0b:0c", "02:00:00:0A:0b": "0"},
    "sn": {"ab12\u2028": "ab12", "a_b": "0"},
    "resolution": {
        "1080#19200": "1080#1920",
        "lcd 480#800 px": "480#800",
        "７２０#１２８０": "0",
    },
    "language": {"qa_XZ": "qa_XZ", "qa": "0", "qa_XZ_x": "0"},
    "sdkversion": {"7": "7", "123": "0"},
    "imsi": {"0123": "0123", "１２３": "0", " 1": "0"},
    **dict.fromkeys(["province", "provincecode", "city", "citycode"], PLACE_CASES),
}


@pytest.mark.parametrize("column", FORMAT_RULES)
def test_format_rule_extracts_match_or_defaults_to_zero(spark, column):
    expected = {None: "0", "": "0", **CLEANING_CASES[column]}
    assert (
        evaluate(spark, apply_format_rule(column), f"{column} string", expected)
        == expected
    )


def test_format_rule_validates_long_strings_in_full(spark):
    expected = {"青" * 200_000: "青" * 200_000, "青" * 200_000 + "é": "0"}
    assert (
        evaluate(spark, apply_format_rule("city"), "city string", expected) == expected
    )


def test_normalize_carrier_code(spark):
    expected = {
        "中国移动中国电信": "46007",
        "x未知": "unknown",
        "蜗牛移动": "0",
        "优友中国联通": "0",
        "12345678": "12345",
        "12345678\r\n": "12345",
        "1234567": "1234567",
        "A.b+c": "A.b+c",
        "A b": "0",
        " 46001": "0",
        "": "0",
        None: "0",
    }
    assert (
        evaluate(spark, normalize_carrier_code("brands"), "brands string", expected)
        == expected
    )


def test_extract_ip_prefix_requires_well_formed_address(spark):
    expected = {
        "10.0.12.7": "10.0.12",
        "10.0.12.7\n": None,
        "10.0.12": None,
        None: None,
    }
    assert evaluate(spark, extract_ip_prefix("ip"), "ip string", expected) == expected


def test_classify_imei(spark):
    valid_imei = make_valid_imei(7)
    expected = {
        None: "missing",
        "": "missing",
        valid_imei + "\n": "malformed",
        valid_imei[1:]: "malformed",
        "0" * 15: "placeholder",
        "1" * 14 + "2": "bad_check_digit",
        valid_imei: "valid",
    }
    assert evaluate(spark, classify_imei("imei"), "imei string", expected) == expected


def test_imei_pairs_are_ordered_lexicographically(spark):
    expected = {("9", "10"): ("10", "9"), ("a", ""): ("", "a"), ("a", None): ("a", "a")}
    pairs = make_df(spark, "imei string, imei2 string", expected)
    assert pairs.withColumns(normalize_imei_order()).collect() == list(
        expected.values()
    )


def test_project_code_uses_placeholder_for_null_fields(spark):
    schema = "oem string, product string, region string, operator string"
    projects = make_df(spark, schema, [("o", None, "", "p")])
    assert projects.select(project_code()).first()[0] == "o_null__p"
