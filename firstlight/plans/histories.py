"""Maintenance jobs for the key history tables: compaction and test device removal."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.clock import earliest_day, latest_day
from firstlight.functions.identifiers import is_test_report
from firstlight.model import DEVICE_KEY, HISTORY_KEYS, NUMERIC_DUMPS
from firstlight.operators.columns import union_all
from firstlight.operators.joins import join_salted
from firstlight.plans.job import seed_history
from firstlight.plans.warehouse import Warehouse
from firstlight.session import run_concurrently
from firstlight.sources.inputs import Inputs, collect_distinct_days
from firstlight.storage.day_table import DayTable
from firstlight.storage.scratch import cut_lineage, new_scratch_path
from firstlight.storage.snapshot_table import publish


def compact_history(history: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key, dropping keys that contain a null since they never match."""
    daily_counts = (
        history.dropna(subset=list(key_columns)).groupBy(*key_columns, "pt").count()
    )
    return daily_counts.groupBy(*key_columns).agg(
        earliest_day("pt").alias("first_pt"),
        latest_day("pt").alias("last_pt"),
        F.count("*").alias("days_noted"),
        F.sum("count").alias("entries"),
    )


def find_test_devices(reports: DataFrame) -> DataFrame:
    """Return the distinct keys of devices flagged as test devices in at least one report."""
    return reports.where(is_test_report()).select(*DEVICE_KEY).dropna().distinct()


def delete_keys(table: DayTable, keys: DataFrame) -> list[str]:
    """Delete the rows that match any of the distinct `keys` and return the rewritten days."""
    keys = cut_lineage(keys)
    affected_days = collect_distinct_days(
        join_salted(table.read(), keys, keys.columns, "left_semi")
    )
    if affected_days:
        table.replace(
            join_salted(table.read(affected_days), keys, keys.columns, "left_anti"),
            affected_days,
        )
    return affected_days


def compact_key_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact each completed history to one row per key, publish both and return their union."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "compact-histories")

    def compact_and_publish(kind: str, key_columns: Sequence[str]) -> DataFrame:
        published = publish(
            compact_history(inputs.history(kind), key_columns),
            f"{output_dir}/{kind}_keys",
        )
        renamed = published.withColumnRenamed(key_columns[-1], "device_key")
        return renamed.select(F.lit(kind).alias("kind"), "*")

    return union_all(
        run_concurrently(
            spark,
            *(partial(compact_and_publish, *item) for item in HISTORY_KEYS.items()),
        )
    )


def purge_test_devices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete test devices from the warehouse's install ID history and return the remaining rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    seed_history(warehouse, inputs, "mid")
    history = warehouse.mid_history
    reports = inputs.reports(*DEVICE_KEY, "istest_device", dumps=NUMERIC_DUMPS)
    delete_keys(history, find_test_devices(reports))
    return history.read().select(*DEVICE_KEY, "pt")
