"""Tests for tables maintained through merges, deletes or full refreshes."""

import pytest
from pyspark.sql import functions as F

from firstlight.model import DEVICE_KEY, REPORT
from firstlight.plans import expected_sql
from firstlight.plans.firmware_periods import VERSION_INPUT_COLUMNS, FirmwarePeriods
from firstlight.plans.histories import purge_test_devices
from firstlight.plans.registry import REGISTRY_INPUT_COLUMNS, DeviceRegistry
from firstlight.quality.dictionaries import validate_dictionaries
from firstlight.sources.inputs import Inputs
from firstlight.storage.snapshot_table import SnapshotTable
from tests.support.compare import assert_matches_sql, sorted_tuples
from tests.support.tables import group_by_key, values_of


def test_registry_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, tmp_path, awkward_dir, fleet
):
    reports_df = Inputs(spark, awkward_dir).reports(*REGISTRY_INPUT_COLUMNS)
    days = fleet.DAYS
    registry = DeviceRegistry(spark, str(tmp_path))
    batches = [days[10:], days[:3], days[:3], days[2:12]]
    is_late = (F.col("pt") == days[-1]) & (F.col("feed") == "v4_pad")
    merged_days = [
        registry.merge(reports_df.where(F.col("pt").isin(batch) & ~is_late))
        for batch in batches
    ]
    assert merged_days == [days[10:], days[:3], [], days[3:10]]
    assert registry.merge(reports_df) == days[-1:]
    with pytest.raises(ValueError, match="was merged with"):
        registry.merge(reports_df.withColumn("id", F.lit(0)))
    late_devices_df = reports_df.where(is_late).select(*DEVICE_KEY).dropna().distinct()
    assert (
        spark.read.parquet(str(tmp_path / "part-3")).count() == late_devices_df.count()
    )

    expected = set()
    for device, rows in group_by_key(fleet.reports(), DEVICE_KEY).items():
        first_values = values_of(rows[0], ["pt", "origin_version"])
        last_values = values_of(
            rows[-1], ["pt", "origin_version", "ip", "brands", "language"]
        )
        expected.add(
            (*device, *first_values, *last_values, len(group_by_key(rows, REPORT)))
        )
    actual = sorted_tuples(registry.read())
    assert len(actual) == len(expected) and set(actual) == expected


def test_firmware_periods_merge_requires_chronological_order(
    spark, tmp_path, awkward_dir, fleet
):
    reports_df = Inputs(spark, awkward_dir).reports(*VERSION_INPUT_COLUMNS)
    periods = FirmwarePeriods(spark, str(tmp_path))
    for last_day in (
        fleet.DAYS[0],
        fleet.DAYS[1],
        fleet.DAYS[1],
        fleet.DAYS[7],
        fleet.DAYS[-1],
    ):
        periods.merge(reports_df.where(F.col("pt") <= last_day))
    with pytest.raises(ValueError, match="2017-02-09 comes too late"):
        periods.merge(reports_df.withColumn("pt", F.lit("2017-02-09")))
    with pytest.raises(ValueError, match=f"{fleet.DAYS[-1]} comes too late"):
        periods.merge(
            reports_df.withColumns({"pt": F.lit(fleet.DAYS[-1]), "feed": F.lit("late")})
        )
    assert_matches_sql(periods.read(), awkward_dir, expected_sql.FIRMWARE_PERIODS)


def test_validation_publishes_unique_lookups_and_quarantines_invalid_lines(
    spark, tmp_path, awkward_dir
):
    schema = validate_dictionaries(spark, awkward_dir, str(tmp_path)).schema
    lookup_df, quarantined_df = (
        SnapshotTable(spark, str(tmp_path / name), schema).read()
        for name in ("lookup", "set_aside")
    )
    assert (
        lookup_df.count()
        == lookup_df.select("dictionary", "dict_key").distinct().count()
        == 10
    )
    assert sorted_tuples(quarantined_df.select("line_no")) == [(2,), (3,), (6,), (9,)]
