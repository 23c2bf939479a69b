"""Readers for the input tables, each stored as one dataset at `<root>/<table>.<format>`."""

from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.days import day_range
from firstlight.model import (
    DUMPS,
    FIRST_DAY,
    LOCATION_COLUMNS,
    LOOKUP_KEY,
    STANDARD_NAMES,
)
from firstlight.operators.columns import select_existing, require_columns, union_all
from firstlight.session import run_concurrently
from firstlight.sources.delivery import (
    DAILY_INPUTS,
    Delivery,
    MissingColumn,
    find_missing_columns,
    check_missing_columns,
)
from firstlight.sources.files import (
    group_files_by_schema,
    list_input_files,
    parse_partition_values,
    resolve_provider,
    read_dictionary,
)
from firstlight.sources.schemas import SCHEMAS, dump_table


class _Table(NamedTuple):
    rows: DataFrame
    gaps: Collection[MissingColumn] = ()


class Inputs:
    """Loads input tables lazily. A dataset is a file or directory, ideally partitioned by `pt`.

    File listings are cached, so call `reopened` to pick up new files. Schemas may differ between
    files. `first_day` is the first day not covered by the inherited key histories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        first_day: str = FIRST_DAY,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self.first_day = first_day
        self._listed: dict[str, DataFrame] = {}
        self._files: dict[str, list[str]] = {}
        self._opened: dict[tuple[str, ...], _Table] = {}

    def reopened(self) -> Self:
        return type(self)(self.spark, self.root, self.file_format, self.first_day)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.file_format}"

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables with their source column names."""
        return [table.rows for table in self._open_all(names)]

    def table(self, name: str) -> DataFrame:
        return self.tables(name)[0]

    def complete_table(self, name: str) -> DataFrame:
        """Return a table after validating that every day has all declared columns."""
        return self._checked(name, SCHEMAS[name].names)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, including undeclared columns."""
        return self.spark.read.load(self.path(name), resolve_provider(self.file_format))

    def dumps(self, dumps: Sequence[str] = DUMPS) -> dict[str, DataFrame]:
        """Return each dump with standardized column names and its source data types."""
        dfs = self.tables(*map(dump_table, dumps))
        return {
            dump: df.withColumnsRenamed(STANDARD_NAMES) for dump, df in zip(dumps, dfs)
        }

    def reports(self, *columns: str, dumps: Sequence[str] = DUMPS) -> DataFrame:
        """Union the raw rows of `dumps`, including duplicates and rows without a location."""
        names = [dump_table(dump) for dump in dumps]
        self._open_all(names)
        return union_all(
            select_existing(self._checked(name, columns), columns) for name in names
        )

    def lookups(self) -> DataFrame:
        return self._checked("device_geo", (*LOOKUP_KEY, "id", *LOCATION_COLUMNS))

    def places(self, *columns: str) -> DataFrame:
        """Union both sources of location data: geo lookups and third-party reports."""
        return (
            self.lookups()
            .select(*columns)
            .union(self.reports(*columns, dumps=["open"]))
        )

    def delivery(self, days: Sequence[str] | None = None) -> Delivery:
        """Return the dumps and lookups delivered on `days` (all days by default)."""
        tables = self._open_all([*map(dump_table, DUMPS), "device_geo"], days)
        *dump_dfs, lookups_df = (table.rows for table in tables)
        missing_columns = {
            missing
            for table in tables
            for missing in table.gaps
            if days is None or missing.day in days
        }
        full_delivery = Delivery(
            dict(zip(DUMPS, dump_dfs)), lookups_df, missing_columns
        )
        day_filter = F.lit(True) if days is None else F.col("pt").isin(*days)
        return full_delivery.transform(
            lambda df: df.where(day_filter).withColumnsRenamed(STANDARD_NAMES)
        )

    def awaited(self, days: Sequence[str]) -> dict[str, list[str]]:
        """Map each day to its pending inputs: those with no data on or after that day.

        An empty day counts as delivered if the input has data for a later day.
        """
        if not days:
            return {}
        arrivals_df = union_all(
            [
                *(
                    self._list(dump_table(d)).select(F.lit(d).alias("input"), "pt")
                    for d in DUMPS
                ),
                self._list("device_geo").selectExpr(
                    "'geo_' || protocol AS input", "pt"
                ),
            ]
        )
        latest_days = dict(
            sorted(
                arrivals_df.where(F.col("pt") >= days[0]).dropna().distinct().collect()
            )
        )
        return {
            day: [name for name in DAILY_INPUTS if latest_days.get(name, "") < day]
            for day in days
        }

    def history(self, kind: str) -> DataFrame:
        """Return the inherited "imei" or "mid" history for the completed days before `first_day`."""
        return self.complete_table(f"{kind}_history").where(
            F.col("pt") < self.first_day
        )

    def dictionary(self, name: str) -> DataFrame:
        """Read a dictionary as (`line_no`, `dict_key`, `dict_value`), adding `line_no` if absent."""
        if "line_no" not in self.table(name).columns:
            return read_dictionary(self.spark, self.path(name), self.file_format)
        return self.complete_table(name).toDF("line_no", "dict_key", "dict_value")

    def delivered_days(self, dumps: Sequence[str] = DUMPS) -> list[str]:
        """Return the days that have reports, in ascending order."""
        return collect_distinct_days(self.reports("pt", dumps=dumps))

    def open_days(self) -> list[str]:
        """Return every calendar day from `first_day` through the latest delivered day."""
        delivered = self.delivered_days()
        return day_range(self.first_day, delivered[-1]) if delivered else []

    def _checked(self, name: str, required_columns: Collection[str]) -> DataFrame:
        """Load a table with standardized names and validate `required_columns` for every day."""
        df, missing_columns = self._open(name)
        check_missing_columns(missing_columns, name, required_columns)
        return require_columns(
            df.withColumnsRenamed(STANDARD_NAMES), required_columns, name
        )

    def _list(self, name: str) -> DataFrame:
        if name not in self._listed:
            reader = self.spark.read.schema(SCHEMAS[name])
            self._listed[name] = reader.load(
                self.path(name), resolve_provider(self.file_format)
            )
        return self._listed[name]

    def _open_all(
        self, names: Sequence[str], days: Sequence[str] | None = None
    ) -> list[_Table]:
        return run_concurrently(
            self.spark, *(partial(self._open, name, days) for name in names)
        )

    def _open(self, name: str, days: Sequence[str] | None = None) -> _Table:
        """Load a table and check the schema of every file that may contain data for `days`."""
        if name not in self._files:
            self._files[name] = list_input_files(self._list(name))
        files = [
            file
            for file in self._files[name]
            if days is None or parse_partition_values(file).get("pt") in (None, *days)
        ]
        if (cache_key := (name, *files)) not in self._opened:
            self._opened[cache_key] = self._inspect(name, files)
        return self._opened[cache_key]

    def _inspect(self, name: str, files: list[str]) -> _Table:
        df = self._list(name)
        files_by_schema = group_files_by_schema(self.spark, files, self.file_format)
        is_partitioned = any("pt" in parse_partition_values(file) for file in files)
        if len(files_by_schema) == 1 and not is_partitioned:
            return _Table(df.drop(*set(df.columns).difference(*files_by_schema)))
        missing_columns = set()
        for file_columns, schema_files in files_by_schema.items():
            if not file_columns.issuperset(df.columns):
                missing_columns |= find_missing_columns(
                    name, self._days_in(schema_files), file_columns
                )
        return _Table(df, missing_columns)

    def _days_in(self, files: list[str]) -> Collection[str]:
        partition_days = {parse_partition_values(file).get("pt") for file in files}
        if None not in partition_days:
            return partition_days
        df = self.spark.read.load(
            files, resolve_provider(self.file_format), "pt string"
        )
        return collect_distinct_days(df.fillna("some day"))


class StreamedInputs(Inputs):
    """Reads the input tables as streaming file sources."""

    def _open(self, name: str, days: Sequence[str] | None = None) -> _Table:
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return _Table(reader.load(self.path(name), resolve_provider(self.file_format)))


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Return the sorted distinct `pt` values. Safe to collect, as there is one row per day."""
    return sorted(row.pt for row in df.select("pt").distinct().collect())
