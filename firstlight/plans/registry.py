"""A registry of every device's first and latest state, updated incrementally from deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from firstlight.model import DEVICE_KEY, REPORT
from firstlight.operators.columns import pack_struct
from firstlight.operators.dedup import aggregate_per_key
from firstlight.plans.ledger import find_unmerged_reports
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import build_schema
from firstlight.storage.scratch import new_scratch_path, staging
from firstlight.storage.upsert_table import UpsertTable

_FIRST_REPORT_COLUMNS = (*REPORT, "origin_version")
_LAST_REPORT_COLUMNS = (*REPORT, "origin_version", "ip", "brands", "language")

# Columns required in every delivery.
REGISTRY_INPUT_COLUMNS = (*DEVICE_KEY, *_LAST_REPORT_COLUMNS)

_SCHEMA = build_schema(
    *DEVICE_KEY,
    "first",
    "last",
    "reports",
    first=build_schema(*_FIRST_REPORT_COLUMNS, id=LongType()),
    last=build_schema(*_LAST_REPORT_COLUMNS, id=LongType()),
    reports=LongType(),
)


class DeviceRegistry:
    """Stores each device's first and last report as structs, allowing out-of-order deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, _SCHEMA, DEVICE_KEY, ["reports"])

    def merge(self, reports: DataFrame) -> list[str]:
        """Upsert a delivery of complete dumps and return the days of the newly merged ones.

        Only the devices present in the delivery are shuffled and written.
        """
        unmerged = find_unmerged_reports(reports, self.table.notes().get("dumps", {}))
        if not unmerged.days:
            return []
        entries = (
            unmerged.reports.dropna(subset=list(DEVICE_KEY))
            .select(*REGISTRY_INPUT_COLUMNS)
            .distinct()
            .select(
                *DEVICE_KEY,
                pack_struct(_FIRST_REPORT_COLUMNS),
                pack_struct(_LAST_REPORT_COLUMNS),
                F.lit(1),
            )
            .toDF(*_SCHEMA.names)
        )
        with staging(self.table.spark) as stage:
            incoming = stage(_merge_entries(entries))
            updated = _merge_entries(
                self.table.look_up(incoming, DEVICE_KEY).unionByName(incoming)
            )
            self.table.upsert(updated, dumps=unmerged.ledger)
        return unmerged.days

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *DEVICE_KEY,
            "first.pt AS first_pt",
            "first.origin_version AS first_version",
            "last.pt AS last_pt",
            "last.origin_version AS last_version",
            "last.ip AS last_ip",
            "last.brands AS last_brands",
            "last.language AS last_language",
            "reports",
        )


def _merge_entries(entries: DataFrame) -> DataFrame:
    return aggregate_per_key(
        entries,
        DEVICE_KEY,
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("reports").alias("reports"),
    )


def update_device_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge any unprocessed dumps into the stored registry and return its contents."""
    registry = DeviceRegistry(spark, output_dir or new_scratch_path(spark, "registry"))
    registry.merge(Inputs(spark, data_dir).reports(*REGISTRY_INPUT_COLUMNS))
    return registry.read()
