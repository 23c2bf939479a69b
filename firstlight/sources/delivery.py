"""Source-independent representation of the activation job's raw input."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from firstlight.model import DUMPS, LOOKUP_KEY, PROTOCOLS, REPORT, STANDARD_NAMES
from firstlight.operators.columns import MissingColumnsError, select_existing
from firstlight.sources.schemas import SCHEMAS

# Inputs expected each day: the four dumps, and the location lookups for three of them.
DAILY_INPUTS = (*DUMPS, *(f"geo_{protocol}" for protocol in PROTOCOLS))


class MissingDumpError(FileNotFoundError):
    """Raised when a dump is entirely missing for a requested day."""


class MissingColumn(NamedTuple):
    """A column, by its standard name, missing from some of a table's files on a given day."""

    table: str
    day: str
    column: str


def find_missing_columns(
    table: str, days: Iterable[str], present_columns: Collection[str]
) -> set[MissingColumn]:
    missing_names = [
        STANDARD_NAMES.get(n, n)
        for n in SCHEMAS[table].names
        if n not in present_columns
    ]
    return {
        MissingColumn(table, day, column) for day in days for column in missing_names
    }


def check_missing_columns(
    missing_columns: Iterable[MissingColumn], table: str, required: Collection[str]
) -> None:
    missing_required = sorted(
        entry
        for entry in missing_columns
        if entry.table == table and entry.column in required
    )
    if missing_required:
        columns = ", ".join(
            entry.column
            for entry in missing_required
            if entry.day == missing_required[0].day
        )
        raise MissingColumnsError(
            f"{table} lacks required columns: {columns} on {missing_required[0].day}"
        )


@dataclass(frozen=True)
class Delivery:
    """Reports by dump and their location lookups, with standard column names and raw values.

    When schemas differ between days, missing columns are null-filled and listed in `gaps`.
    """

    dumps: Mapping[str, DataFrame]
    lookups: DataFrame
    gaps: Collection[MissingColumn] = ()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Delivery":
        dumps = {dump: func(df) for dump, df in self.dumps.items()}
        return Delivery(dumps, func(self.lookups), self.gaps)

    def narrowed(self, columns: Iterable[str]) -> "Delivery":
        """Select only `columns`, plus the keys needed to order reports and join their locations."""
        selected_columns = (*REPORT, *LOOKUP_KEY, *columns)
        return self.transform(lambda df: select_existing(df, selected_columns))


class DumpSource(Protocol):
    def delivery(self, days: Sequence[str]) -> Delivery:
        """Return the reports and location lookups delivered on `days`."""

    def awaited(self, days: Sequence[str]) -> dict[str, list[str]]:
        """Return the `DAILY_INPUTS` still pending for each of `days`."""
