"""Per-device streaming jobs that accept out-of-order reports: latest state and cloned-IMEI alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from firstlight.functions.clock import has_plausible_event_time
from firstlight.functions.formats import is_fifteen_digits, is_non_empty
from firstlight.model import CLONE_INSTALL_THRESHOLD, DEVICE_KEY, NUMERIC_DUMPS, REPORT
from firstlight.operators.ranking import top_n_per_group
from firstlight.sources.inputs import Inputs, StreamedInputs
from firstlight.sources.schemas import build_schema
from firstlight.storage.batch_table import BatchTable
from firstlight.storage.scratch import staging
from firstlight.storage.upsert_table import UpsertTable
from firstlight.streaming.base import MAX_LATE_DAYS, StreamingJob


class LatestDeviceState(StreamingJob):
    """Tracks each device's firmware and network as of its latest plausible event time.

    The upsert table resolves which report is the latest, so the streaming query is stateless.
    """

    INPUT = (*DEVICE_KEY, "up_time", "origin_version", "networktype", "ip", *REPORT)

    def follow(self, landing: StreamedInputs, inputs: Inputs) -> StreamingQuery:
        return self.start(landing.reports(*self.INPUT, dumps=NUMERIC_DUMPS))

    def start(self, reports: DataFrame) -> StreamingQuery:
        valid_reports = reports.select(*self.INPUT).where(
            has_plausible_event_time(MAX_LATE_DAYS)
        )
        writer = valid_reports.dropna(subset=list(DEVICE_KEY)).writeStream
        return self._start(
            writer.foreachBatch(lambda batch_df, _: self._table.upsert(batch_df))
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(*REPORT)

    @property
    def _table(self) -> UpsertTable:
        schema = build_schema(*self.INPUT, up_time=LongType(), id=LongType())
        return UpsertTable(
            self.spark, self.output_path, schema, DEVICE_KEY, ("up_time", *REPORT)
        )


class CloneAlerts(StreamingJob):
    """Emits one alert per IMEI, in the micro-batch where it reaches five distinct installs.

    At most five install ids are stored per IMEI, so state stays bounded even for a factory-default
    IMEI. The ids are stored in a keyed table where each batch looks up and upserts only its own
    IMEIs, because a Python state function would cost milliseconds for every IMEI in the fleet.
    """

    INPUT = ("imei", "mid")
    _SCHEMA = build_schema("imei", "evidence", evidence=ArrayType(StringType()))

    def follow(self, landing: StreamedInputs, inputs: Inputs) -> StreamingQuery:
        return self.start(landing.reports(*self.INPUT, dumps=NUMERIC_DUMPS))

    def start(self, reports: DataFrame) -> StreamingQuery:
        valid_reports = reports.select(*self.INPUT).where(
            is_fifteen_digits("imei") & is_non_empty("mid")
        )
        return self._start(valid_reports.writeStream.foreachBatch(self.check_batch))

    def read(self) -> DataFrame:
        return self._alerts.read()

    def check_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the alerts for a micro-batch, then upsert its evidence.

        Alerts are written first, so a replayed batch either rewrites the same alerts or finds none.
        """
        capped_installs = top_n_per_group(
            batch_df.distinct(), ["imei"], ["mid"], CLONE_INSTALL_THRESHOLD, "position"
        )
        with staging(self.spark) as stage:
            batch_installs = stage(
                capped_installs.groupBy("imei").agg(
                    F.collect_list("mid").alias("shown")
                )
            )
            updates = stage(
                _get_updated_evidence(
                    self._evidence.look_up(batch_installs, ["imei"]), batch_installs
                )
            )
            self._alerts.append(
                updates.where(F.col("installs") == CLONE_INSTALL_THRESHOLD), batch_id
            )
            self._evidence.upsert(updates)

    @property
    def _evidence(self) -> UpsertTable:
        schema = StructType([*self._SCHEMA]).add("installs", "integer")
        return UpsertTable(
            self.spark, f"{self.path}/evidence", schema, ["imei"], ["installs"]
        )

    @property
    def _alerts(self) -> BatchTable:
        return BatchTable(self.spark, self.output_path, self._SCHEMA)


def _get_updated_evidence(
    stored_evidence: DataFrame, batch_installs: DataFrame
) -> DataFrame:
    """Merge `batch_installs` into the stored evidence and return only the IMEIs that changed."""
    existing_ids = F.coalesce("evidence", F.array())
    merged_ids = F.slice(
        F.array_union(existing_ids, F.sort_array("shown")), 1, CLONE_INSTALL_THRESHOLD
    )
    return (
        batch_installs.join(stored_evidence, "imei", "left")
        .where(F.size(merged_ids) > F.size(existing_ids))
        .select("imei", F.sort_array(merged_ids).alias("evidence"))
        .withColumn("installs", F.size("evidence"))
    )
