"""Entry points that run the activation job or its steps on a directory of input tables.

Output tables are written to `warehouse_dir`, which defaults to the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.model import DEVICE_KEY, DIMENSIONS, FIRST_DAY, HISTORY_KEYS, REPORT
from firstlight.operators.columns import select_existing
from firstlight.plans.clean import Dictionaries, clean_reports
from firstlight.plans.job import (
    ActivationJob,
    require_not_inherited,
    seed_history,
    initialise_warehouse,
)
from firstlight.plans.new_devices import (
    activations,
    new_devices,
    new_handsets,
    new_installs,
)
from firstlight.plans.published import build_device_records, build_paired_counts
from firstlight.plans.unify import unify_reports
from firstlight.plans.warehouse import NEW_DEVICES, Warehouse
from firstlight.session import run_concurrently
from firstlight.sources.delivery import MissingDumpError
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage


def clean_dimensions(inputs: Inputs) -> DataFrame:
    """Return the identifier and dimension columns of the clean detail for all delivered days."""
    geolocated = unify_reports(
        inputs.delivery(), (*DIMENSIONS, "imei2", "secondoperator")
    )
    return clean_reports(geolocated, Dictionaries.read(inputs))


def clean_new_devices(inputs: Inputs, *dimensions: str) -> DataFrame:
    """Return new handsets and installs for all delivered days, with cleaned `dimensions`."""
    reports = select_existing(
        clean_dimensions(inputs), (*REPORT, *DEVICE_KEY, "imei", "imei2", *dimensions)
    )
    return new_devices(reports, inputs.history("imei"), inputs.history("mid"))


def clean_device_detail(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the clean detail for all delivered days and return it."""
    inputs = Inputs(spark, data_dir)
    job = _job(inputs, warehouse_dir)
    days = inputs.open_days()
    job.store_detail(days)
    return job.warehouse.detail.read(days).drop("feed", "id")


def new_devices_by_imei(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add each delivered day's new IMEIs to the history table and return them."""
    inputs = Inputs(spark, data_dir)
    return _extend_history(inputs, warehouse_dir, "imei", activations(inputs, "imei"))


def new_devices_by_mid(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add each delivered day's new install ids to the history table and return them."""
    inputs = Inputs(spark, data_dir)
    reports = unify_reports(inputs.delivery(), DEVICE_KEY).select(*REPORT, *DEVICE_KEY)
    new_keys = new_installs(reports, inputs.history("mid"))
    return _extend_history(inputs, warehouse_dir, "mid", new_keys)


def new_device_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the new-device table for all delivered days, with one full record per new handset."""
    inputs = Inputs(spark, data_dir)
    detail = clean_reports(unify_reports(inputs.delivery()), Dictionaries.read(inputs))
    return build_device_records(new_handsets(detail, inputs.history("imei"))).to(
        NEW_DEVICES
    )


def daily_activation_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: str = FIRST_DAY,
) -> DataFrame:
    """Write all five tables for one day and return its activation counts."""
    inputs = Inputs(spark, data_dir)
    require_not_inherited(day, inputs.first_day)
    job = _prepare_job(inputs, warehouse_dir)
    try:
        job.run_day(day)
    except MissingDumpError:
        # Completely empty input means there are no activations, not that a dump is late.
        if inputs.delivered_days():
            raise
    return job.warehouse.daily_counts.read([day])


def activation_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill all five tables for all delivered days in one pass and return the counts."""
    inputs = Inputs(spark, data_dir)
    job, days = run_concurrently(
        spark, lambda: _prepare_job(inputs, warehouse_dir), inputs.open_days
    )
    warehouse = job.warehouse
    if days:
        if warehouse.finished_day() > days[-1]:
            raise ValueError(
                f"{warehouse.root} is finished beyond the last day of {data_dir}"
            )
        warehouse.start_on(warehouse.first_day())
        job.backfill(days[-1])
        for history in map(warehouse.history, HISTORY_KEYS):
            history.clear([day for day in history.stored_days() if day > days[-1]])
    return warehouse.daily_counts.read(days)


def pair_imei_and_mid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily counts for all delivered days in the legacy full-join format."""
    devices = cut_lineage(clean_new_devices(Inputs(spark, data_dir), *DIMENSIONS))
    return build_paired_counts(
        devices.where(F.isnotnull("imei2")), devices.where(F.isnull("imei2"))
    )


def _job(inputs: Inputs, warehouse_dir: str | None) -> ActivationJob:
    return ActivationJob(
        inputs, Dictionaries.read(inputs), Warehouse(inputs.spark, warehouse_dir)
    )


def _prepare_job(inputs: Inputs, warehouse_dir: str | None) -> ActivationJob:
    warehouse = Warehouse(inputs.spark, warehouse_dir)
    job, _ = run_concurrently(
        inputs.spark,
        lambda: _job(inputs, warehouse.root),
        lambda: initialise_warehouse(warehouse, inputs),
    )
    return job


def _extend_history(
    inputs: Inputs, warehouse_dir: str | None, kind: str, new_keys: DataFrame
) -> DataFrame:
    warehouse = Warehouse(inputs.spark, warehouse_dir)
    days, _ = run_concurrently(
        inputs.spark, inputs.open_days, lambda: seed_history(warehouse, inputs, kind)
    )
    warehouse.history(kind).replace(new_keys, days)
    return warehouse.history(kind).read(days)
