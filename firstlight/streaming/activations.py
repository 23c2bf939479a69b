"""Streaming activation jobs: one event per new device, and running daily totals."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from firstlight.model import (
    ADDRESS_KEY,
    DEVICE_KEY,
    FEEDS,
    HANDSET_KEY,
    HISTORY_KEYS,
    PROJECT_KEY,
    REPORT,
)
from firstlight.operators.key_filter import prefilter_by_keys
from firstlight.plans.new_devices import (
    new_handsets,
    new_installs,
    extract_observations,
)
from firstlight.plans.published import count_handsets_and_installs
from firstlight.plans.warehouse import Warehouse
from firstlight.session import run_concurrently
from firstlight.sources.delivery import Delivery
from firstlight.sources.inputs import Inputs, StreamedInputs, collect_distinct_days
from firstlight.sources.schemas import build_schema
from firstlight.storage.batch_table import BatchTable
from firstlight.storage.day_table import DayTable
from firstlight.storage.scratch import staging
from firstlight.streaming.base import StreamingJob, deduplicate_within_batches


class NewDeviceAnnouncements(StreamingJob):
    """Emits the first report received for each device not in the history, exactly once.

    A device may reappear at any time, so there is no watermark. State holds one key per device.
    """

    INPUT = (*DEVICE_KEY, *REPORT)
    _SCHEMA = build_schema(*INPUT, id=LongType())

    def follow(self, streams: StreamedInputs, inputs: Inputs) -> StreamingQuery:
        return self.start(streams.reports(*self.INPUT), inputs.history("mid"))

    def start(self, reports_df: DataFrame, mid_history_df: DataFrame) -> StreamingQuery:
        non_null_df = reports_df.select(*self.INPUT).dropna()
        first_reports_df = deduplicate_within_batches(
            non_null_df, DEVICE_KEY
        ).dropDuplicates(list(DEVICE_KEY))
        process_batch = partial(self.announce_batch, mid_history_df.select(*DEVICE_KEY))
        return self._start(first_reports_df.writeStream.foreachBatch(process_batch))

    def read(self) -> DataFrame:
        return self._announcements.read()

    def announce_batch(
        self, history_df: DataFrame, first_reports_df: DataFrame, batch_id: int
    ) -> None:
        """Append a micro-batch's first reports for devices that are not in `history_df`.

        A stream-static anti join would shuffle the full history for every batch. Instead, the
        history is only scanned and prefiltered by the batch's keys, whatever the size of either.
        """
        with staging(self.spark) as stage:
            candidates_df = stage(first_reports_df)
            known_devices_df = prefilter_by_keys(
                history_df, candidates_df, DEVICE_KEY
            ).distinct()
            new_devices_df = candidates_df.join(
                known_devices_df, list(DEVICE_KEY), "left_anti"
            )
            self._announcements.append(new_devices_df, batch_id)

    @property
    def _announcements(self) -> BatchTable:
        return BatchTable(self.spark, self.output_path, self._SCHEMA)


class DailyActivationTotals(StreamingJob):
    """Incrementally updates both key histories and the daily totals per project as dumps arrive.

    Each micro-batch is written to day partitions and aggregated with the batch job's logic. A batch
    containing only new days updates just those. Late-arriving rows cause their day and all later
    days to be recomputed.
    """

    INPUT = (*REPORT, *ADDRESS_KEY, *HANDSET_KEY)
    _ARRIVALS = build_schema(*INPUT, "batch", id=LongType(), batch=LongType())
    _TOTALS = build_schema(
        "pt",
        *PROJECT_KEY,
        "imei_sum",
        "mid_sum",
        imei_sum=LongType(),
        mid_sum=LongType(),
    )

    def follow(self, streams: StreamedInputs, inputs: Inputs) -> StreamingQuery:
        return self.start(
            streams.reports(*self.INPUT),
            lambda: inputs.reopened().lookups(),
            inputs.history("imei"),
            inputs.history("mid"),
        )

    def start(
        self,
        reports_df: DataFrame,
        load_lookups: Callable[[], DataFrame],
        imei_history_df: DataFrame,
        mid_history_df: DataFrame,
    ) -> StreamingQuery:
        """Start the query, reloading the lookups for each micro-batch.

        New keys are stored separately from the inherited histories.
        """
        inherited_histories = {"imei": imei_history_df, "mid": mid_history_df}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.count_batch(load_lookups(), inherited_histories, batch_df, batch_id)

        return self._start(
            reports_df.select(*self.INPUT).writeStream.foreachBatch(process_batch)
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def history(self, kind: str) -> DayTable:
        """Return the table of "imei" or "mid" keys first seen by this stream."""
        return Warehouse(self.spark, self.path).history(kind)

    def count_batch(
        self,
        lookups_df: DataFrame,
        inherited_histories: dict[str, DataFrame],
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        arrivals_table = DayTable(self.spark, f"{self.path}/arrivals", self._ARRIVALS)
        batch_days = collect_distinct_days(batch_df)
        if not batch_days:
            return
        arrivals_table.append_batch(batch_df, batch_id)
        days = [day for day in arrivals_table.stored_days() if day >= batch_days[0]]
        reports_df = arrivals_table.read(days)
        dumps = {
            dump: reports_df.where(F.col("feed").isin(*feeds))
            for dump, feeds in FEEDS.items()
        }
        delivery = Delivery(dumps, lookups_df.where(F.col("pt").isin(days)))

        def update_history(
            kind: str, find_new_keys: Callable[..., DataFrame]
        ) -> DataFrame:
            history_table = self.history(kind)
            prior_keys_df = inherited_histories[kind].unionByName(
                history_table.before(days[0])
            )
            history_table.replace(
                find_new_keys(
                    observations_df,
                    prefilter_by_keys(
                        prior_keys_df, observations_df, HISTORY_KEYS[kind]
                    ),
                ),
                days,
            )
            return history_table.read(days)

        with staging(self.spark) as stage:
            observations_df = stage(extract_observations(delivery, "imei", "mid"))
            handsets_df, installs_df = run_concurrently(
                self.spark,
                partial(update_history, "imei", new_handsets),
                partial(update_history, "mid", new_installs),
            )
        self._totals.replace(
            count_handsets_and_installs(handsets_df, installs_df, ("pt", *PROJECT_KEY)),
            days,
        )

    @property
    def _totals(self) -> DayTable:
        return DayTable(self.spark, self.output_path, self._TOTALS)
