"""Report traffic by device event time: hourly counts and sessions per install.

Both jobs expect days to arrive in order, with up to `late_days` of lateness. Reports within a day
may arrive in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from firstlight.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    to_epoch_day,
    has_plausible_event_time,
    count_whole_periods,
)
from firstlight.functions.formats import is_non_empty
from firstlight.model import NUMERIC_DUMPS, REPORT
from firstlight.sources.inputs import Inputs, StreamedInputs
from firstlight.sources.schemas import build_schema
from firstlight.storage.filesystem import first_file
from firstlight.storage.upsert_table import UpsertTable
from firstlight.streaming.base import (
    MAX_LATE_DAYS,
    StreamingJob,
    deduplicate_within_batches,
)
from firstlight.streaming.lateness import WatermarkedJob

# Maximum inactivity gap within a session, in seconds.
SESSION_GAP_SECONDS = 1800


class HourlyReportCounts(WatermarkedJob):
    """Counts distinct reports, both total and late, per feed and event-time hour.

    The watermark is on the delivery date rather than the event time. An incorrect device clock
    therefore can't advance it, a late report never falls behind it, and one week less of state
    is retained.
    """

    # Update mode emits counts as they change, so no-data micro-batches would produce no output.
    SETTINGS = {
        **StreamingJob.SETTINGS,
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    INPUT = (*REPORT, "up_time")
    _KEY = ("feed", "hour_start", "delivered")
    _SCHEMA = build_schema(
        *_KEY,
        "reports",
        hour_start=LongType(),
        delivered=LongType(),
        reports=LongType(),
    )

    def follow(self, landing: StreamedInputs, inputs: Inputs) -> StreamingQuery:
        return self.start(landing.reports(*self.INPUT, dumps=NUMERIC_DUMPS))

    def start(self, reports: DataFrame) -> StreamingQuery:
        valid_reports = reports.select(*self.INPUT).where(
            has_plausible_event_time(MAX_LATE_DAYS)
        )
        delivery_day_start = F.timestamp_seconds(
            to_epoch_day("pt").cast("bigint") * DAY_SECONDS
        )
        hour_start = count_whole_periods(F.col("up_time"), HOUR_SECONDS) * HOUR_SECONDS
        counts = (
            deduplicate_within_batches(valid_reports, REPORT)
            .withColumn("delivered", delivery_day_start)
            .withWatermark("delivered", f"{self.late_days + 1} days")
            .dropDuplicates(["delivered", "feed", "id"])
            .groupBy("feed", hour_start.alias("hour_start"), "delivered")
            .agg(F.count("*").alias("reports"))
            .withColumn("delivered", F.unix_seconds("delivered"))
        )
        writer = counts.writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(lambda batch_df, _: self._table.upsert(batch_df))
        )

    def read(self) -> DataFrame:
        self.require_complete()
        late_count = F.when(
            F.col("delivered") > F.col("hour_start"), F.col("reports")
        ).otherwise(0)
        return (
            self._table.read()
            .groupBy("feed", "hour_start")
            .agg(
                F.sum("reports").alias("reports"),
                F.sum(late_count).alias("late_reports"),
            )
        )

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, self.output_path, self._SCHEMA, self._KEY, ["reports"]
        )


class ReportSessions(WatermarkedJob):
    """Sessionizes each install's deduplicated reports. A late report can still merge open sessions.

    A session is appended to the table once no report with a plausible event time can change it.
    Sessions are merged within each partition before the shuffle, which reduces a retry storm to
    a few rows.
    """

    SETTINGS = {
        **StreamingJob.SETTINGS,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    INPUT = (*REPORT, "mid", "up_time")
    _SCHEMA = build_schema(
        "mid",
        "session_start",
        "session_end",
        "reports",
        session_start=LongType(),
        session_end=LongType(),
        reports=LongType(),
    )

    def follow(self, landing: StreamedInputs, inputs: Inputs) -> StreamingQuery:
        return self.start(landing.reports(*self.INPUT, dumps=NUMERIC_DUMPS))

    def start(self, reports: DataFrame) -> StreamingQuery:
        valid_reports = reports.where(
            has_plausible_event_time(MAX_LATE_DAYS) & is_non_empty("mid")
        )
        # Event times are whole seconds, so the extra 500 ms makes the session gap inclusive.
        session_window = F.session_window(
            "clock", f"{SESSION_GAP_SECONDS * 1000 + 500} milliseconds"
        )
        sessions = (
            deduplicate_within_batches(valid_reports.select(*self.INPUT), REPORT)
            .withColumn("clock", F.timestamp_seconds("up_time"))
            .withWatermark("clock", f"{MAX_LATE_DAYS + self.late_days + 1} days")
            .dropDuplicates([*REPORT, "clock"])
            .groupBy("mid", session_window)
            .count()
        )
        return self._start_appending(_to_epoch_seconds(sessions))

    def closed(self) -> DataFrame:
        """Return the finalized sessions, which can no longer change."""
        self.require_complete()
        return self._appended(self._SCHEMA)

    def read(self) -> DataFrame:
        """Return the closed sessions plus the open ones in the state store as of the last batch."""
        if first_file(self.spark, f"{self.checkpoint_path}/commits") is None:
            return self.closed()
        state_df = self.spark.read.format("statestore").load(self.checkpoint_path)
        return self.closed().union(_to_epoch_seconds(state_df.select("value.*")))


def _to_epoch_seconds(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "mid",
        F.unix_seconds("session_window.start").alias("session_start"),
        (F.unix_seconds("session_window.end") - SESSION_GAP_SECONDS).alias(
            "session_end"
        ),
        F.col("count").alias("reports"),
    )
