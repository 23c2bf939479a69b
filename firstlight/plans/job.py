"""The activation job: process one or more days of raw dumps into the warehouse tables."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from firstlight.days import (
    add_days,
    day_range,
    batch_days_by_size,
    batch_days_by_count,
    valid_day,
)
from firstlight.functions.identifiers import normalize_imei_order
from firstlight.model import DIMENSIONS, DUMPS, HISTORY_KEYS, REPORT
from firstlight.operators.columns import (
    select_existing,
    union_all,
    union_allow_missing,
    union_common_columns,
)
from firstlight.operators.day_layout import count_rows_per_day, rows_per_wave
from firstlight.operators.fetch import fetch_chosen
from firstlight.operators.key_filter import prefilter_by_keys
from firstlight.plans.clean import Dictionaries, Rule, clean_reports
from firstlight.plans.new_devices import new_handsets, new_installs
from firstlight.plans.published import daily_counts, build_device_records
from firstlight.plans.reconcile import compare_totals, describe
from firstlight.plans.unify import unify_reports
from firstlight.plans.warehouse import Warehouse
from firstlight.session import run_concurrently
from firstlight.sources.delivery import DumpSource, MissingDumpError
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import staging, staging_folder

log = logging.getLogger(__name__)

# Maximum number of days per catch-up batch. Does not affect the output.
READ_AHEAD_DAYS = 31

# Maximum number of reports per batch; defaults to one full task per core. A larger batch does not
# improve cluster utilization and loses more work if the run is interrupted.
READ_AHEAD_REPORTS_SETTING = "spark.firstlight.readAhead.maxReports"

_ACTIVATION_TABLES = ("new_devices", "imei_history", "mid_history", "daily_counts")


def log_report(report: Row) -> None:
    log.log(logging.INFO if report.within_limit else logging.WARNING, describe(report))


def seed_history(warehouse: Warehouse, inputs: Inputs, kind: str) -> None:
    """Seed the "imei" or "mid" history table with the inherited keys if it has no partitions."""
    history = warehouse.history(kind)
    if not history.stored_days():
        history.write(inputs.complete_table(f"{kind}_history"))


def initialise_warehouse(warehouse: Warehouse, inputs: Inputs) -> None:
    """Initialise the warehouse to start on the first day of `inputs`. Idempotent."""
    if not warehouse.is_set_up():
        seed_tasks = (
            partial(seed_history, warehouse, inputs, kind) for kind in HISTORY_KEYS
        )
        run_concurrently(warehouse.spark, *seed_tasks)
        warehouse.start_on(inputs.first_day)


def require_not_inherited(day: str, first_day: str) -> None:
    """Reject a day before `first_day`: it has no dumps, so overwriting it would delete its keys."""
    if valid_day(day) < first_day:
        raise ValueError(
            f"{day} is part of the inherited history and can't be counted again"
        )


@dataclass(frozen=True)
class ActivationJob:
    """Computes activations from `source` and writes them to `warehouse`.

    Runs are idempotent: each day is checked only against keys from earlier days and overwrites its
    own partition of each table. If `legacy` provides the legacy system's counts, each day is
    reconciled against them before it is marked finished, and the result is passed to `notify`.
    `rules` run after the built-in cleaning. A day is ready once at least one dump has reached it,
    or, with `wait_for_all`, once every input has.
    """

    source: DumpSource
    dictionaries: Dictionaries
    warehouse: Warehouse
    legacy: DataFrame | None = None
    notify: Callable[[Row], None] = log_report
    rules: Sequence[Rule] = ()
    wait_for_all: bool = False

    def run_day(self, day: str) -> None:
        """Overwrite one day in all five tables, and mark it finished if all earlier days are.

        History partitions of unfinished earlier days are unreliable, so the keys for those days
        are read from their dumps.
        """
        require_not_inherited(day, self.warehouse.first_day())
        pending_days = self._pending(day)
        with self._delivered([day]) as days:
            if days:
                self.store_detail(days)
                self.store_activations(
                    self.warehouse, days, uncounted=pending_days[:-1]
                )
        reports = self._reconcile(self.warehouse, days)
        if pending_days == days:
            self._sign_off(days, reports)
        else:
            self._send(reports)

    def catch_up(self, to_day: str, read_ahead: int = READ_AHEAD_DAYS) -> list[str]:
        """Process the pending days through `to_day`, committing one at a time, and return them.

        Up to `read_ahead` small days are computed in one batch; a large day gets its own. Each day
        is then published, reconciled and marked finished in order, so an interrupted run resumes
        at the day in progress and loses at most one batch. An undelivered day raises
        `MissingDumpError` after the preceding days are finished.
        """
        with self._delivered(self._pending(to_day)) as delivered_days:
            for days in self._passes(delivered_days, read_ahead):
                if len(days) == 1:
                    self._finish_together(days)
                else:
                    self._finish_in_turn(days)
        return delivered_days

    def backfill(self, to_day: str) -> list[str]:
        """Produce the same tables as `catch_up` in one batch, saving progress only at the end."""
        with self._delivered(self._pending(to_day)) as days:
            if days:
                self._finish_together(days)
        return days

    def redo_from(self, day: str) -> list[str]:
        """Reprocess a finished day whose input changed, and all later days, which depend on it.

        Progress is rolled back first, so the next catch-up completes an interrupted run.
        """
        require_not_inherited(day, self.warehouse.first_day())
        finished_day = self.warehouse.finished_day()
        if day > finished_day:
            raise ValueError(
                f"{day} can't be redone, since only days through {finished_day} are done"
            )
        self.warehouse.mark_finished(add_days(day, -1))
        return self.backfill(finished_day)

    def clean_detail(self, days: Sequence[str]) -> DataFrame:
        """Return the cleaned, geolocated reports for `days`. Only this step reads dumps."""
        return clean_reports(
            unify_reports(self.source.delivery(days), by_day=True),
            self.dictionaries,
            self.rules,
        )

    def store_detail(self, days: Sequence[str]) -> None:
        self.warehouse.detail.replace_unshuffled(self.clean_detail(days), days)

    def store_activations(
        self,
        target: Warehouse,
        days: Sequence[str],
        detail: DataFrame | None = None,
        uncounted: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions for `days` in the four `target` tables derived from `detail`.

        `detail` defaults to the job's stored detail table. `uncounted` lists earlier unfinished days.
        New devices are identified from key columns only; the other columns are fetched afterwards.
        """
        detail = self.warehouse.detail.read(days) if detail is None else detail
        reports = detail.withColumns(normalize_imei_order())
        get_known_keys = partial(self._earlier_keys, reports, days, uncounted)

        with staging(target.spark) as stage:

            def fetch_first_seen(
                kind: str, find_new: Callable[..., DataFrame], df: DataFrame
            ) -> DataFrame:
                key_columns = (*REPORT, *HISTORY_KEYS[kind])
                new_keys = stage(
                    find_new(
                        select_existing(reports, key_columns), get_known_keys(kind)
                    )
                )
                return fetch_chosen(df, new_keys, key_columns, stage)

            def store_handsets() -> DataFrame:
                records = build_device_records(
                    fetch_first_seen("imei", new_handsets, reports)
                )
                target.new_devices.replace_unshuffled(records, days)
                return target.new_devices.read(days)

            def find_installs() -> DataFrame:
                return stage(
                    fetch_first_seen(
                        "mid",
                        new_installs,
                        select_existing(detail, (*REPORT, *DIMENSIONS, "mid")),
                    )
                )

            handsets, installs = run_concurrently(
                target.spark, store_handsets, find_installs
            )
            counts = daily_counts(handsets, installs)
            run_concurrently(
                target.spark,
                lambda: target.daily_counts.replace_unshuffled(counts, days),
                lambda: target.imei_history.replace_unshuffled(handsets, days),
                lambda: target.mid_history.replace_unshuffled(installs, days),
            )

    def _earlier_keys(
        self,
        reports: DataFrame,
        days: Sequence[str],
        uncounted: Sequence[str],
        kind: str,
    ) -> DataFrame:
        """Return keys from earlier days outside `days`, prefiltering a large history by `reports`.

        For a smaller history, building the filter would shuffle more data than the history itself.
        """
        history = self.warehouse.history(kind).before(days[-1])
        keys = history.where(~F.col("pt").isin(*days, *uncounted))
        if uncounted:
            keys = union_common_columns(
                [keys, self.clean_detail(uncounted).withColumns(normalize_imei_order())]
            )
        elif keys.count() <= reports.count():
            return keys
        return prefilter_by_keys(keys, reports, HISTORY_KEYS[kind])

    def _passes(self, pending_days: list[str], read_ahead: int) -> Iterator[list[str]]:
        """Split `pending_days` into batches limited by day count and report count."""
        spark = self.warehouse.spark
        max_reports = int(
            spark.conf.get(READ_AHEAD_REPORTS_SETTING, str(rows_per_wave(spark)))
        )
        for days in batch_days_by_count(pending_days, read_ahead):
            yield from batch_days_by_size(
                days, self._reports_per_day(days) if len(days) > 1 else {}, max_reports
            )

    def _reports_per_day(self, days: Sequence[str]) -> dict[str, int]:
        try:
            dumps = self.source.delivery(days).dumps.values()
        except MissingDumpError:
            # The batch will hit the same error and fall back to processing one day at a time.
            return {}
        return count_rows_per_day(
            union_allow_missing(select_existing(dump, ["pt"]) for dump in dumps)
        )

    def _finish_together(self, days: Sequence[str]) -> None:
        self.store_detail(days)
        self.store_activations(self.warehouse, days)
        self._sign_off(days, self._reconcile(self.warehouse, days))

    def _finish_in_turn(self, days: Sequence[str]) -> None:
        """Compute all `days` in a staging warehouse, then commit each day by copying its rows."""
        try:
            self.store_detail(days)
        except MissingDumpError:
            # Process one day at a time; the error is raised again on the day with the missing dump.
            self.catch_up(days[-1], read_ahead=1)
            return
        with staging_folder(self.warehouse.spark) as staging_dir:
            staging_warehouse = Warehouse(self.warehouse.spark, staging_dir)
            self.store_activations(staging_warehouse, days)
            reports = self._reconcile(staging_warehouse, days)
            tables = (
                (*_ACTIVATION_TABLES, "reconciliation")
                if reports
                else _ACTIVATION_TABLES
            )
            for day in days:
                self.warehouse.take_over(staging_warehouse, tables, [day])
                self._sign_off(
                    [day], [report for report in reports if report.pt == day]
                )

    def _reconcile(self, target: Warehouse, days: Sequence[str]) -> list[Row]:
        """Write and return one reconciliation report per day. Exceeding the limit is not fatal."""
        if self.legacy is None:
            return []
        comparison = compare_totals(target.daily_counts.read(days), self.legacy, days)
        target.reconciliation.replace(comparison, days)
        return sorted(target.reconciliation.read(days).collect())

    def _send(self, reports: Sequence[Row]) -> None:
        for report in reports:
            try:
                self.notify(report)
            except Exception:
                log.exception(
                    "the reconciliation of %s is stored but couldn't be sent", report.pt
                )

    def _sign_off(self, days: Sequence[str], reports: Sequence[Row]) -> None:
        self._send(reports)
        self.warehouse.mark_finished(days[-1])
        log.info("finished all days through %s", days[-1])

    @contextmanager
    def _delivered(self, days: list[str]) -> Iterator[list[str]]:
        """Yield the days before the first one that is not ready, then raise for that day, if any."""
        for day, missing_inputs in self.source.awaited(days).items():
            if missing_inputs and (
                self.wait_for_all or set(DUMPS) <= set(missing_inputs)
            ):
                yield days[: days.index(day)]
                raise MissingDumpError(
                    f"{day} still awaits {', '.join(missing_inputs)}"
                )
        yield days

    def _pending(self, to_day: str) -> list[str]:
        return day_range(add_days(self.warehouse.finished_day(), 1), to_day)


def build_run_summary(warehouse: Warehouse, days: Sequence[str]) -> DataFrame:
    """Return table metrics for each of `days` that has data, along with the last finished day."""
    counts = warehouse.daily_counts.read(days)
    metrics = {
        "detail_rows": (warehouse.detail.read(days), F.lit(1)),
        "imei_keys": (warehouse.imei_history.read(days), F.lit(1)),
        "mid_keys": (warehouse.mid_history.read(days), F.lit(1)),
        "imei_sum": (counts, F.col("imei_sum")),
        "mid_sum": (counts, F.col("mid_sum")),
        "diff": (warehouse.reconciliation.read(days), F.col("diff")),
    }
    metric_rows = union_all(
        df.select("pt", F.lit(metric).alias("figure"), value.alias("amount"))
        for metric, (df, value) in metrics.items()
    )
    return (
        metric_rows.groupBy("pt")
        .pivot("figure", list(metrics))
        .sum("amount")
        .fillna(0)
        .withColumn("finished_day", F.lit(warehouse.finished_day()))
    )
