"""Bloom filter over the install history, so only possible matches need an exact lookup."""

from pyspark.sql import DataFrame, SparkSession

from firstlight.model import DEVICE_KEY
from firstlight.operators.bloom import build_bloom_filter, with_bloom_flag
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import new_scratch_path
from firstlight.storage.snapshot_table import publish


def write_history_summary(mid_history: DataFrame, path: str) -> DataFrame:
    """Write and return a Bloom filter of the known devices, using under three bytes per device."""
    return publish(
        build_bloom_filter(mid_history.dropna(subset=list(DEVICE_KEY)), DEVICE_KEY),
        path,
    )


def flag_maybe_known_devices(reports: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each distinct reported device with `maybe_known`, which has no false negatives."""
    devices = reports.select(*DEVICE_KEY).dropna().distinct()
    return with_bloom_flag(devices, bloom_filter, DEVICE_KEY, "maybe_known")


def approx_history_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the legacy history and check all reported devices against it."""
    inputs = Inputs(spark, data_dir)
    bloom_filter = write_history_summary(
        inputs.history("mid"), output_dir or new_scratch_path(spark, "known-devices")
    )
    return flag_maybe_known_devices(inputs.reports(*DEVICE_KEY), bloom_filter)
