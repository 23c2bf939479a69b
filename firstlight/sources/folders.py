"""Reader for exported dumps: one folder per day and feed, any of which may be missing."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstlight.model import DUMPS, FEEDS, PROTOCOLS, STANDARD_NAMES
from firstlight.operators.calendar import create_days_df
from firstlight.operators.columns import (
    common_column_names,
    union_all,
    union_allow_missing,
    union_common_columns,
)
from firstlight.session import run_concurrently
from firstlight.sources.delivery import (
    DAILY_INPUTS,
    Delivery,
    MissingDumpError,
    find_missing_columns,
)
from firstlight.sources.files import (
    group_files_by_schema,
    list_input_files,
    resolve_provider,
)
from firstlight.sources.schemas import SCHEMAS, dump_table
from firstlight.storage.filesystem import exists

_PATH_COLUMNS = ("feed", "protocol", "pt")

_INVENTORY_SCHEMA = (
    "pt string, feed string, found boolean, row_count bigint, null_imeis bigint, "
    "empty_imeis bigint, battery_kept boolean"
)


@dataclass(frozen=True)
class Folder:
    """An existing folder, with the declared columns common to all of its files."""

    day: str
    feed: str
    path: str
    schema: StructType


@dataclass(frozen=True)
class DumpFolders:
    """Reader for `<root>/<layout>` folders, where day and feed are encoded only in the path.

    A protocol's location lookups are stored alongside the feeds, as the feed `geo_<protocol>`.
    `folder_names` maps a feed to its folder name where the two differ.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    layout: str = "{day}/{feed}"
    folder_names: Mapping[str, str] = field(default_factory=dict)

    def find(
        self, days: Sequence[str], feeds: Sequence[str], table: str
    ) -> list[Folder]:
        """Return existing folders, skipping missing ones. Raise an error if a day has none."""
        probes = (
            partial(self._probe, day, feed, table) for day in days for feed in feeds
        )
        folders = [folder for folder in run_concurrently(self.spark, *probes) if folder]
        missing_days = sorted(set(days) - {folder.day for folder in folders})
        if missing_days:
            raise MissingDumpError(
                f"{self.root} has no folder of {', '.join(feeds)} for {', '.join(missing_days)}"
            )
        return folders

    def read(self, folders: Sequence[Folder]) -> DataFrame:
        """Union each day's `folders` on their common columns, lowercased, plus `feed` and `pt`.

        A column retained on only some days is null on the others.
        """
        return union_allow_missing(
            map(self._read_alike, _group_by_daily_schema(folders))
        )

    def dump(self, dump: str, days: Sequence[str]) -> DataFrame:
        """Read all available feeds of one dump for `days`."""
        return self.read(self.find(days, FEEDS[dump], dump_table(dump)))

    def lookups(self, days: Sequence[str]) -> DataFrame:
        """Read the location lookups for `days`. Every protocol must have a folder for every day."""
        return self._read_lookups(self._find_lookups(days))

    def delivery(self, days: Sequence[str]) -> Delivery:
        folders_by_table = {
            dump_table(d): self.find(days, FEEDS[d], dump_table(d)) for d in DUMPS
        }
        folders_by_table["device_geo"] = self._find_lookups(days)
        missing_columns = {
            entry
            for table, folders in folders_by_table.items()
            for folder in folders
            for entry in find_missing_columns(
                table, [folder.day], (*folder.schema.names, *_PATH_COLUMNS)
            )
        }
        dumps = {dump: self.read(folders_by_table[dump_table(dump)]) for dump in DUMPS}
        raw_delivery = Delivery(
            dumps, self._read_lookups(folders_by_table["device_geo"]), missing_columns
        )
        return raw_delivery.transform(lambda df: df.withColumnsRenamed(STANDARD_NAMES))

    def awaited(self, days: Sequence[str]) -> dict[str, list[str]]:
        def has_arrived(name: str, day: str) -> bool:
            feeds = FEEDS.get(name, [name])
            return any(exists(self.spark, self._path(day, feed)) for feed in feeds)

        return {
            day: [name for name in DAILY_INPUTS if not has_arrived(name, day)]
            for day in days
        }

    def _read_alike(self, folders: Sequence[Folder]) -> DataFrame:
        """Read `folders` in one scan per feed and schema, so more days don't enlarge the plan."""
        paths_by_scan = defaultdict(list)
        for folder in folders:
            paths_by_scan[folder.feed, folder.schema].append(folder.path)
        return union_common_columns(
            [
                self.spark.read.load(
                    paths, resolve_provider(self.file_format), schema
                ).withColumns({"feed": F.lit(feed), "pt": self._day_of_file(feed)})
                for (feed, schema), paths in paths_by_scan.items()
            ]
        )

    def _find_lookups(self, days: Sequence[str]) -> list[Folder]:
        feeds = (f"geo_{protocol}" for protocol in PROTOCOLS)
        return [
            folder for feed in feeds for folder in self.find(days, [feed], "device_geo")
        ]

    def _read_lookups(self, folders: Sequence[Folder]) -> DataFrame:
        protocol = F.replace("feed", F.lit("geo_"))
        return self.read(folders).withColumn("protocol", protocol).drop("feed")

    def _probe(self, day: str, feed: str, table: str) -> Folder | None:
        path = self._path(day, feed)
        declared_schema = SCHEMAS[table]
        if not exists(self.spark, path):
            return None
        files = list_input_files(
            self.spark.read.load(
                path, resolve_provider(self.file_format), declared_schema
            )
        )
        if not files:
            raise MissingDumpError(f"{path} has no files yet")
        common_columns = frozenset.intersection(
            *group_files_by_schema(self.spark, files, self.file_format)
        )
        return Folder(
            day,
            feed,
            path,
            StructType([f for f in declared_schema if f.name in common_columns]),
        )

    def _path(self, day: str, feed: str) -> str:
        return f"{self.root}/{self._layout_of(feed).format(day=day)}"

    def _layout_of(self, feed: str) -> str:
        return self.layout.replace("{feed}", self.folder_names.get(feed, feed))

    def _day_of_file(self, feed: str) -> Column:
        prefix, suffix = self._layout_of(feed).split("{day}")
        pattern = rf"/{re.escape(prefix)}(\d{{4}}-\d\d-\d\d){re.escape(suffix)}/[^/]+$"
        return F.regexp_extract("_metadata.file_path", pattern, 1)


def build_feed_inventory(
    source: DumpFolders, days: Sequence[str], dump: str = "v4"
) -> DataFrame:
    """Build ingestion statistics for a dump, with one row per day and expected feed.

    Each row shows whether the folder was found, its row count, its null and empty IMEI counts,
    and whether the day's union retained `battery`, which older feeds lack.
    """
    groups = _group_by_daily_schema(source.find(days, FEEDS[dump], dump_table(dump)))
    if not groups:
        return source.spark.createDataFrame([], _INVENTORY_SCHEMA)
    return union_all(
        _build_group_inventory(source, folders, FEEDS[dump]) for folders in groups
    )


def _group_by_daily_schema(folders: Sequence[Folder]) -> list[list[Folder]]:
    """Group folders by their day's schema: the columns common to all folders of that day."""
    by_day = defaultdict(list)
    by_columns = defaultdict(list)
    for folder in folders:
        by_day[folder.day].append(folder)
    for day_folders in by_day.values():
        by_columns[
            tuple(common_column_names(folder.schema.names for folder in day_folders))
        ] += day_folders
    return list(by_columns.values())


def _build_group_inventory(
    source: DumpFolders, folders: list[Folder], feeds: Sequence[str]
) -> DataFrame:
    """Build the inventory for days that share a schema and can be read as one DataFrame."""
    reports = source.read(folders)
    counts = reports.groupBy("pt", "feed").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("imei")).alias("null_imeis"),
        F.count_if(F.col("imei") == "").alias("empty_imeis"),
    )
    folder_exists = F.concat_ws("/", "pt", "feed").isin(
        [f"{folder.day}/{folder.feed}" for folder in folders]
    )
    expected_feeds = (
        create_days_df(source.spark, sorted({folder.day for folder in folders}))
        .withColumn("feed", F.explode(F.lit(list(feeds))))
        .withColumn("found", folder_exists)
    )
    return (
        expected_feeds.join(counts, ["pt", "feed"], "left")
        .fillna(0)
        .withColumn("battery_kept", F.lit("battery" in reports.columns))
    )
