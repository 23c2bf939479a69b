"""Reconcile warehouse tables to find days with missing, duplicated or mispartitioned data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.model import DEVICE_KEY, HANDSET_KEY, PROJECT_KEY, REPORT
from firstlight.operators.columns import select_existing, union_all, union_allow_missing
from firstlight.operators.folding import pack_text_columns
from firstlight.plans.new_devices import new_devices
from firstlight.plans.warehouse import Warehouse
from firstlight.storage.scratch import cut_lineage

CHECKS = ("imei_history", "new_device_detail", "mid_history", "imei_sum", "mid_sum")


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Reconcile derived tables against the stored detail and inherited keys, per day and check.

    Both history tables and the new-device table are compared by key, and both daily count measures
    by project. `missing` and `surplus` sum shortfalls and excesses separately, so mispartitioned
    data is detected even when the daily total matches. Reads no raw dumps and modifies no tables.
    """
    first_day = warehouse.first_day()
    stored_tables = {
        name: table.read().where(F.col("pt") >= first_day)
        for name, table in warehouse.tables.items()
    }
    reports = select_existing(
        stored_tables["detail"], (*REPORT, *DEVICE_KEY, "imei", "imei2")
    )
    prior_histories = (
        warehouse.history(kind).before(first_day) for kind in ("imei", "mid")
    )
    expected = cut_lineage(new_devices(reports, *prior_histories))
    handsets = expected.where(F.isnotnull("imei2"))
    installs = expected.where(F.isnull("imei2"))
    counts = stored_tables["daily_counts"]
    comparisons = [
        _reconcile(
            handsets,
            HANDSET_KEY,
            imei_history=(stored_tables["imei_history"], F.lit(1)),
            new_device_detail=(stored_tables["new_devices"], F.lit(1)),
        ),
        _reconcile(
            installs, DEVICE_KEY, mid_history=(stored_tables["mid_history"], F.lit(1))
        ),
        _reconcile(handsets, PROJECT_KEY, imei_sum=(counts, F.col("imei_sum"))),
        _reconcile(
            installs.dropna(subset="mid"),
            PROJECT_KEY,
            mid_sum=(counts, F.col("mid_sum")),
        ),
    ]
    results = cut_lineage(union_all(comparisons))
    days = results.select("pt").union(reports.select("pt")).distinct()
    daily_checks = days.withColumn("check_name", F.explode(F.lit(list(CHECKS))))
    return daily_checks.join(results, ["pt", "check_name"], "left").fillna(0)


def _reconcile(
    expected: DataFrame, keys: Sequence[str], **checks: tuple[DataFrame, Column]
) -> DataFrame:
    """Compare `expected` with each check's table and measure, shuffling it once for all checks."""
    sources = {"expected": (expected, F.lit(1)), **checks}
    combined = union_allow_missing(
        df.select("pt", *keys, measure.alias(name))
        for name, (df, measure) in sources.items()
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in sources)
    per_key = (
        pack_text_columns(combined, keys)
        .groupBy("pt", "_folded", "_apart")
        .agg(*totals)
    )
    per_check = per_key.unpivot(
        ["pt", "expected"], list(checks), "check_name", "stored"
    )
    difference = F.col("stored") - F.col("expected")
    return per_check.groupBy("pt", "check_name").agg(
        F.sum("expected").alias("expected"),
        F.sum("stored").alias("stored"),
        F.sum(F.greatest(-difference, F.lit(0))).alias("missing"),
        F.sum(F.greatest(difference, F.lit(0))).alias("surplus"),
    )
