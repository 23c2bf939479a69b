"""Streaming jobs that bound their state with a watermark and fail rather than silently drop late rows."""

import math
import time
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firstlight.storage.journal import Journal
from firstlight.streaming.base import StreamingJob

# Allowed lateness: how many days a dump may lag behind newer dumps and still be ingested.
LATE_DUMP_DAYS = 3

_POLL_INTERVAL_SECONDS = 5


class LateDumpError(RuntimeError):
    """Raised when reports arrive after the watermark has evicted their state."""


class WatermarkedJob(StreamingJob):
    """Retains each day's state for `late_days` more days. If a dump arrives after that, awaiting the
    query fails, as does every later attempt to start the job or read its incomplete result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        trigger: Mapping[str, Any] | None = None,
        late_days: int = LATE_DUMP_DAYS,
    ):
        super().__init__(spark, path, trigger)
        self.late_days = late_days
        self._losses = Journal(spark, f"{self.path}/losses")
        self._query: StreamingQuery | None = None

    def require_complete(self) -> None:
        """Raise `LateDumpError` if this run or an earlier one has dropped a late report."""
        if self._query and not self._losses.latest():
            for progress in self._query.recentProgress:
                if dropped_count := sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                ):
                    self._losses.save(batch=progress.batchId, reports=dropped_count)
                    self._query.stop()
        if data_loss := self._losses.latest():
            raise LateDumpError(
                f"batch {data_loss['batch']} of {self.path} dropped {data_loss['reports']} late reports; "
                "run the job into a new folder, with more late_days"
            )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        self.require_complete()
        self._query = super()._start(writer)
        return _MonitoredQuery(self._query, self)


class _MonitoredQuery:
    """Wraps a `StreamingQuery` to check for rows dropped by the watermark while it is awaited."""

    def __init__(self, query: StreamingQuery, job: WatermarkedJob):
        self._query, self._job = query, job

    def __getattr__(self, name: str) -> Any:
        return getattr(self._query, name)

    def awaitTermination(self, timeout: float | None = None) -> bool:
        deadline = time.monotonic() + (timeout or math.inf)
        terminated = False
        while (
            not terminated
            and (remaining_seconds := deadline - time.monotonic()) > 0.001
        ):
            terminated = self._query.awaitTermination(
                min(remaining_seconds, _POLL_INTERVAL_SECONDS)
            )
            self._job.require_complete()
        return terminated

    def processAllAvailable(self) -> None:
        self._query.processAllAvailable()
        self._job.require_complete()
