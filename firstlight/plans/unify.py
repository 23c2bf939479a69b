"""Step 1: enrich reports with their location and union the four dumps into a common schema."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.casts import NUMERIC_TYPES, to_number, format_timestamp
from firstlight.functions.formats import FORMAT_RULES
from firstlight.model import (
    ADDRESS_KEY,
    DIMENSIONS,
    LOCATION_COLUMNS,
    LOOKUP_KEY,
    PROTOCOLS,
    REPORT,
)
from firstlight.operators.columns import (
    pack_struct,
    select_existing,
    require_columns,
    union_common_columns,
)
from firstlight.operators.dedup import aggregate_per_key, first_per_key
from firstlight.operators.joins import join_first_by_day, join_salted
from firstlight.sources.delivery import Delivery, MissingColumn, check_missing_columns
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import dump_table

UNIFIED_COLUMNS = (
    "pt",
    "imei",
    "imei2",
    "mid",
    "ip",
    "mac",
    "sn",
    "imsi",
    "oem",
    "product",
    "region",
    "operator",
    "origin_version",
    "resolution",
    "brands",
    "release",
    "language",
    "appversion",
    "sdkversion",
    "sim1_carrier",
    "platform",
    "devicetype",
    "data_version",
    "apntype",
    "networktype",
    "devicesinfoext",
    "secondoperator",
    "maingid",
    "secondgid",
    "province",
    "provincecode",
    "city",
    "citycode",
    "sim1_spn",
    "sim2_spn",
    "sim2_imsi",
    "esn",
    "gcmid",
    "co7",
    "co8",
    "co9",
    "rebootsign",
    "selfsign",
    "rebootappversion",
    "up_time",
    "last_checktime",
    "istest_device",
    "is_push",
    "push_time",
    *LOCATION_COLUMNS,
)

# Columns needed for cleaning and counting. Any other column is dropped if a dump lacks it.
REQUIRED_COLUMNS = frozenset(
    (*DIMENSIONS, *FORMAT_RULES, *NUMERIC_TYPES, "imei2", "secondoperator")
)


def unify_reports(
    delivery: Delivery, columns: Iterable[str] | None = None, *, by_day: bool = False
) -> DataFrame:
    """Union the geolocated reports of all dumps on their common columns.

    Reports without a matching lookup are dropped; duplicates are retained. `feed` and `id` are
    kept because they determine which of a device's reports is counted. If `columns` is given,
    other columns are pruned from the read and the shuffle. Common columns are resolved per day,
    so a day's rows don't depend on which other days are read. With `by_day`, the reports are
    counted eagerly and the output is partitioned for writing by day.
    """
    required_columns = REQUIRED_COLUMNS if columns is None else frozenset(columns)
    _validate_schemas(delivery, required_columns)
    if columns is not None:
        delivery = delivery.narrowed(sorted(required_columns))
    geolocated = attach_locations(
        union_reports_with_protocol(delivery), delivery.lookups, by_day=by_day
    )
    unified = union_common_columns(
        [geolocated, harmonise_types(delivery.dumps["open"])]
    )
    return _nullify_missing_columns(unified, delivery.gaps)


def harmonise_types(reports: DataFrame) -> DataFrame:
    """Cast time and flag columns to common types to avoid implicit coercion in a union."""
    casts = {}
    for field in reports.schema:
        if field.name in NUMERIC_TYPES:
            casts[field.name] = to_number(field, NUMERIC_TYPES[field.name])
        elif field.name == "push_time":
            casts[field.name] = format_timestamp(field)
    return reports.withColumns(casts)


def union_reports_with_protocol(delivery: Delivery) -> DataFrame:
    """Union the reports that need a geo lookup, tagging each with its `protocol`."""
    return union_common_columns(
        [
            harmonise_types(delivery.dumps[protocol]).withColumn(
                "protocol", F.lit(protocol)
            )
            for protocol in PROTOCOLS
        ]
    )


def attach_locations(
    reports: DataFrame, lookups: DataFrame, *, by_day: bool = False
) -> DataFrame:
    """Join each report to the location from its first lookup, dropping unmatched reports."""
    locations = select_existing(lookups, (*LOOKUP_KEY, "id", *LOCATION_COLUMNS))
    if by_day:
        return join_first_by_day(reports, locations, LOOKUP_KEY, ["id"])
    first_locations = first_per_key(locations, LOOKUP_KEY, ["id"]).drop("id")
    return join_salted(reports, first_locations, LOOKUP_KEY)


def summarise_lookups(lookups: DataFrame) -> DataFrame:
    """Return the first location per lookup key, with counts of lookups and distinct locations."""
    per_location = lookups.groupBy(*LOOKUP_KEY, *LOCATION_COLUMNS).agg(
        F.count("*").alias("lookups"), F.min("id").alias("id")
    )
    per_key = aggregate_per_key(
        per_location,
        ("pt", "protocol", *ADDRESS_KEY),
        F.sum("lookups").alias("lookups"),
        F.count("*").alias("locations"),
        F.min_by(pack_struct(LOCATION_COLUMNS), "id").alias("first"),
    )
    return per_key.select("*", "first.*").drop("first")


def _validate_schemas(delivery: Delivery, required_columns: frozenset[str]) -> None:
    location_columns = required_columns.intersection(LOCATION_COLUMNS)
    required_by_table = {
        "device_geo": (delivery.lookups, {*LOOKUP_KEY, "id", *location_columns})
    }
    for dump, df in delivery.dumps.items():
        dump_columns = (
            required_columns - location_columns
            if dump in PROTOCOLS
            else required_columns
        )
        required_by_table[dump_table(dump)] = df, {*REPORT, *ADDRESS_KEY, *dump_columns}
    for table, (df, columns) in required_by_table.items():
        check_missing_columns(delivery.gaps, table, columns)
        require_columns(df, columns, table)


def _nullify_missing_columns(
    reports: DataFrame, missing_columns: Iterable[MissingColumn]
) -> DataFrame:
    """Set a column to null on the days when it is missing from any dump."""
    days_by_column = defaultdict(set)
    for missing in missing_columns:
        days_by_column[missing.column].add(missing.day)
    return reports.withColumns(
        {
            name: F.when(~F.col("pt").isin(sorted(days_by_column[name])), F.col(name))
            for name in reports.columns
            if name in days_by_column
        }
    )


def unify_device_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocated reports for all days in the unified schema, before cleaning."""
    return select_existing(
        unify_reports(Inputs(spark, data_dir).delivery()), UNIFIED_COLUMNS
    )


def dedup_geo_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate geo lookups by protocol, day and address, and count conflicting locations."""
    return summarise_lookups(Inputs(spark, data_dir).lookups())
