"""Date arithmetic on days, which are `yyyy-MM-dd` strings throughout the library."""

from collections.abc import Mapping
from datetime import date, timedelta


def valid_day(text: str) -> str:
    """Validate and return a date in exact `yyyy-MM-dd` format, as days are compared as strings."""
    if date.fromisoformat(text).isoformat() != text:
        raise ValueError(f"{text!r} is not written as yyyy-MM-dd")
    return text


def add_days(day: str, num_days: int) -> str:
    return (date.fromisoformat(valid_day(day)) + timedelta(days=num_days)).isoformat()


def day_range(first_day: str, last_day: str) -> list[str]:
    """Return all days from `first_day` to `last_day` inclusive; empty if `last_day` is earlier."""
    span = date.fromisoformat(valid_day(last_day)) - date.fromisoformat(
        valid_day(first_day)
    )
    return [add_days(first_day, offset) for offset in range(span.days + 1)]


def batch_days_by_count(days: list[str], batch_size: int) -> list[list[str]]:
    """Split `days` into consecutive batches of at most `batch_size` days."""
    if batch_size < 1:
        raise ValueError("a step must hold at least one day")
    return [
        days[start : start + batch_size] for start in range(0, len(days), batch_size)
    ]


def batch_days_by_size(
    days: list[str], sizes: Mapping[str, int], max_size: int
) -> list[list[str]]:
    """Split `days` into consecutive batches whose `sizes` sum to at most `max_size`.

    A day larger than `max_size` gets its own batch.
    """
    batches, remaining_capacity = [], 0
    for day in days:
        size = sizes.get(day, 0)
        if not batches or size > remaining_capacity:
            batches.append([])
            remaining_capacity = max_size
        batches[-1].append(day)
        remaining_capacity -= size
    return batches
