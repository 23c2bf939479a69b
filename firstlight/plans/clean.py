"""Step 2: clean the unified reports using the lookup tables and the format rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.carriers import normalize_carrier_code
from firstlight.functions.formats import (
    FORMAT_RULES,
    extract_match_or_invalid,
    apply_format_rule,
)
from firstlight.model import REPORT
from firstlight.operators.columns import require_columns
from firstlight.operators.dictionary import (
    apply_corrections,
    get_latest_entries,
    look_up,
)
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import DICTIONARIES

# A string column name and the regex to extract from it.
Rule = tuple[str, str]

# For fields that the built-in rules leave dirty, or invalidate even though they are partly usable.
SALVAGE_RULES = (
    ("mid", "[0-9A-Fa-f]{16}"),
    ("imei2", r"^\d{15}$"),
    ("ip", "^[^,:]+"),
    ("ip", r"^\d{1,3}(\.\d{1,3}){3}$"),
    ("release", r"\d+(\.\d+)*"),
    ("networktype", "^[0-9A-Z]*"),
)


@dataclass(frozen=True)
class Dictionaries:
    """The three manually maintained lookup tables."""

    provinces: DataFrame
    cities: DataFrame
    carriers: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> "Dictionaries":
        inputs.tables(*DICTIONARIES)
        return cls(*map(inputs.dictionary, DICTIONARIES))


def clean_reports(
    reports: DataFrame, dictionaries: Dictionaries, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Clean a batch or streaming DataFrame of reports without adding or dropping rows.

    Lookups run first because they are keyed by the raw values. Additional `rules` run last.
    """
    return (
        reports.transform(correct_places, dictionaries.provinces, dictionaries.cities)
        .transform(name_carriers, dictionaries.carriers)
        .transform(apply_format_rules)
        .transform(apply_rules, rules)
    )


def correct_places(
    reports: DataFrame, provinces: DataFrame, cities: DataFrame
) -> DataFrame:
    """Correct the English province and city names where the Chinese name has a lookup entry."""
    reports = apply_corrections(
        reports, get_latest_entries(provinces), "province_zh", "province_en"
    )
    return apply_corrections(reports, get_latest_entries(cities), "city_zh", "city_en")


def name_carriers(reports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Correct the SIM 1 carrier name and add the SIM 2 carrier name, both by carrier code.

    A lookup entry with a null name never overwrites the value reported for SIM 1. For SIM 2
    the lookup table is the only source, so such an entry clears the name.
    """
    reports = apply_corrections(
        reports, get_latest_entries(carriers), "brands", "sim1_carrier"
    )
    carriers_with_nulls = get_latest_entries(carriers, keep_null_values=True)
    return look_up(reports, carriers_with_nulls, "secondoperator", "sim2_carrier")


def apply_format_rules(reports: DataFrame) -> DataFrame:
    """Clean every column that has a built-in format rule, in a single projection."""
    existing_columns = set(reports.columns)
    cleaned_columns = {
        name: apply_format_rule(name)
        for name in FORMAT_RULES
        if name in existing_columns
    }
    if "brands" in existing_columns:
        cleaned_columns["brands"] = normalize_carrier_code("brands")
    return reports.withColumns(cleaned_columns)


def apply_rules(frame: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply regex extraction rules to string columns, chaining rules on the same column in order."""
    return frame.withColumns(_build_rule_columns(frame, rules))


def _build_rule_columns(frame: DataFrame, rules: Sequence[Rule]) -> dict[str, Column]:
    column_types = dict(
        require_columns(frame, dict(rules), "the table to clean").dtypes
    )
    cleaned_columns = {}
    for column, pattern in rules:
        if column_types[column] != "string":
            raise ValueError(
                f"a rule needs a text column, but {column} is {column_types[column]}"
            )
        try:
            # Spark evaluates inline tables eagerly, so an invalid regex fails here, not in a task.
            frame.sparkSession.sql("VALUES (rlike('', :pattern))", {"pattern": pattern})
        except AnalysisException as error:
            raise ValueError(
                f"the rule for {column} has an invalid pattern: {pattern}"
            ) from error
        cleaned_columns[column] = extract_match_or_invalid(
            cleaned_columns.get(column, F.col(column)), pattern
        )
    return cleaned_columns


def clean_by_rule_list(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = SALVAGE_RULES
) -> DataFrame:
    """Apply `rules` to the raw reports and add `changed`, the number of modified columns per row."""
    reports = Inputs(spark, data_dir).reports(*REPORT, *dict(rules))
    cleaned_columns = _build_rule_columns(reports, rules)
    change_flags = (
        (~value.eqNullSafe(F.col(name))).cast("int")
        for name, value in cleaned_columns.items()
    )
    return reports.withColumns(
        {**cleaned_columns, "changed": sum(change_flags, F.lit(0))}
    )
