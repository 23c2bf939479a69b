"""Format validation rules for string fields in device reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel stored in a cleaned column when the reported value is missing or invalid.
INVALID_VALUE = "0"

# Allow word characters, common Chinese characters, punctuation and spaces; reject garbled text.
_PLACE_NAME_PATTERN = r"^[\w一-龥\p{P}\p{M}\p{Z}$|+=]+$"

# Regex that extracts the valid part of each column. `$` also matches before a single trailing line
# break, which is then excluded from the match.
FORMAT_RULES = {
    "imei": r"^[/0-9a-zA-Z_:-]+$",
    "ip": r"^\d{1,3}(\.\d{1,3}){3}$",
    "mac": r"^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}$",
    "sn": r"^[A-Za-z0-9]+$",
    "province": _PLACE_NAME_PATTERN,
    "provincecode": _PLACE_NAME_PATTERN,
    "city": _PLACE_NAME_PATTERN,
    "citycode": _PLACE_NAME_PATTERN,
    "resolution": r"\d{3,4}#\d{3,4}",
    "language": r"^[A-Za-z]{2}_[A-Za-z]{2}$",
    "sdkversion": r"^\d{1,2}$",
    "imsi": r"^\d+$",
}


def extract_first_match(column: str, pattern: str, group: int = 0) -> Column:
    """Extract the first match of `pattern`, or null if the match is missing or empty."""
    return F.nullif(F.regexp_extract(column, pattern, group), F.lit(""))


def apply_format_rule(column: str) -> Column:
    """Extract the part of `column` that matches its format rule, or return `INVALID_VALUE`."""
    match = F.regexp_extract(F.coalesce(column, F.lit("")), FORMAT_RULES[column], 0)
    # Referencing the match twice triggers subexpression elimination, so it is computed once in a
    # separate method. Inlining all twelve rules would make the generated code for a full-width row
    # too large for the JVM to compile.
    return F.concat(match, F.when(match == "", INVALID_VALUE).otherwise(""))


def extract_match_or_invalid(value: Column, pattern: str) -> Column:
    """Extract the first match of an arbitrary `pattern`, even if empty; `INVALID_VALUE` if none."""
    return F.coalesce(
        F.get(F.regexp_extract_all(value, F.lit(pattern), 0), 0), F.lit(INVALID_VALUE)
    )


def is_non_empty(column: str) -> Column:
    """Return true if the string is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def is_fifteen_digits(column: str) -> Column:
    """Return true if the entire string is exactly 15 digits, the format of an IMEI or IMSI."""
    return F.col(column).rlike(r"\A\d{15}\z")


def extract_ip_prefix(column: str) -> Column:
    """Extract the first three octets of a dotted IPv4 address; null for any other format."""
    return extract_first_match(column, r"\A(\d{1,3}\.\d{1,3}\.\d{1,3})\.\d{1,3}\z", 1)
