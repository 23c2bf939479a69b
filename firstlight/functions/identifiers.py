"""Column expressions that identify or classify a device."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstlight.functions.formats import is_fifteen_digits, is_non_empty
from firstlight.model import PROJECT_KEY


def normalize_imei_order() -> dict[str, Column]:
    """Return `withColumns` expressions that put the smaller IMEI in `imei`, the larger in `imei2`.

    If only one IMEI is present, it fills both columns. A dual-SIM handset may report its IMEIs in
    either order and must still count as one handset.
    """
    return {"imei": F.least("imei", "imei2"), "imei2": F.greatest("imei", "imei2")}


def project_code() -> Column:
    """Concatenate the project key columns, writing nulls as "null" to preserve field positions."""
    return F.array_join(F.array(*PROJECT_KEY), "_", null_replacement="null")


def is_test_report() -> Column:
    """Return true if the report is flagged as from a test unit, or null if the flag is missing."""
    return F.col("istest_device") != 0


def classify_imei(column: str) -> Column:
    """Return the first validation failure for a raw IMEI, or "valid"."""
    return (
        F.when(~is_non_empty(column), "missing")
        .when(~is_fifteen_digits(column), "malformed")
        .when(F.col(column).rlike(r"^(\d)\1+$"), "placeholder")
        .when(~F.call_function("luhn_check", F.col(column)), "bad_check_digit")
        .otherwise("valid")
    )
