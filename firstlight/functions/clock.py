"""Date and epoch time expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_FORMATTABLE_EPOCH_RANGE = (-62135596800, 253402300799)


def to_epoch_day(day: Column | str) -> Column:
    """Convert a `yyyy-MM-dd` column to days since 1970-01-01."""
    return F.unix_date(F.to_date(day))


def format_epoch_day(epoch_day: Column | str) -> Column:
    """Format an epoch day as `yyyy-MM-dd`. Inverse of `to_epoch_day`."""
    return F.date_from_unix_date(epoch_day).cast("string")


def earliest_day(day: Column | str) -> Column:
    """Return the minimum of a `yyyy-MM-dd` column. Casting to date avoids a sort aggregate."""
    return F.min(F.to_date(day)).cast("string")


def latest_day(day: Column | str) -> Column:
    """Return the maximum of a `yyyy-MM-dd` column. Casting to date avoids a sort aggregate."""
    return F.max(F.to_date(day)).cast("string")


def explode_day_range(first_day: Column | str, last_day: Column | str) -> Column:
    """Generate one row per epoch day from `first_day` to `last_day` inclusive."""
    return F.explode(F.sequence(first_day, last_day))


def count_whole_periods(seconds: Column, period_seconds: int) -> Column:
    """Floor-divide `seconds` by `period_seconds`. The result is exact for every 64-bit value."""
    quotient = F.call_function("div", seconds, F.lit(period_seconds))
    return quotient - (seconds % period_seconds < 0).cast("bigint")


def format_epoch_seconds(column: str) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss`; null for invalid or out-of-range values."""
    seconds = F.col(column).try_cast("bigint")
    valid_seconds = F.when(seconds.between(*_FORMATTABLE_EPOCH_RANGE), seconds)
    return F.timestamp_add("SECOND", valid_seconds, _epoch()).cast("string")


def parse_epoch_seconds(column: str) -> Column:
    """Parse a timestamp in exact `yyyy-MM-dd HH:mm:ss` format to epoch seconds; null if invalid."""
    has_valid_format = F.col(column).rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
    )
    timestamp = F.when(has_valid_format, F.col(column)).try_cast("timestamp_ntz")
    return (timestamp - _epoch()).cast("bigint")


def has_plausible_event_time(max_late_days: int) -> Column:
    """Return true if `up_time` is on the delivery day `pt` or up to `max_late_days` earlier."""
    day_start = to_epoch_day("pt").cast("bigint") * DAY_SECONDS
    min_event_time = day_start - max_late_days * DAY_SECONDS
    return F.col("up_time").between(min_event_time, day_start + DAY_SECONDS - 1)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
