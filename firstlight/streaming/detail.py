"""Streaming versions of the activation job's first two steps: geo enrichment and cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from firstlight.model import ADDRESS_KEY, REPORT
from firstlight.operators.columns import select_existing
from firstlight.operators.dedup import first_per_key
from firstlight.operators.joins import join_salted
from firstlight.operators.key_filter import KeyFilter, prefilter_by_keys
from firstlight.plans.clean import Dictionaries, clean_reports
from firstlight.plans.unify import harmonise_types
from firstlight.plans.warehouse import DETAIL, DETAIL_COLUMNS
from firstlight.sources.inputs import Inputs, StreamedInputs, collect_distinct_days
from firstlight.sources.schemas import build_schema
from firstlight.storage.day_table import DayTable
from firstlight.storage.scratch import staging
from firstlight.streaming.base import StreamingJob

_LOCATION_COLUMNS = ("country_en", "province_zh", "city_zh")


class CleanOpenReports(StreamingJob):
    """Cleans third-party reports row by row and appends them to a day-partitioned table."""

    _SCHEMA = StructType([DETAIL[name] for name in ("id", *DETAIL_COLUMNS)]).add(
        "batch", "long"
    )

    def follow(self, streams: StreamedInputs, inputs: Inputs) -> StreamingQuery:
        return self.start(streams.dumps(["open"])["open"], Dictionaries.read(inputs))

    def start(
        self, reports_df: DataFrame, dictionaries: Dictionaries
    ) -> StreamingQuery:
        cleaned_df = clean_reports(harmonise_types(reports_df), dictionaries)
        # Unlike the file sink, a batch write can rebalance by day to avoid small files.
        writer = select_existing(cleaned_df, self._SCHEMA.names).writeStream
        return self._start(writer.foreachBatch(self._cleaned.append_batch))

    def read(self) -> DataFrame:
        return self._cleaned.read().drop("batch")

    @property
    def _cleaned(self) -> DayTable:
        return DayTable(self.spark, self.output_path, self._SCHEMA)


class LocatedReports(StreamingJob):
    """Joins one protocol's reports with its geo lookups, regardless of arrival order.

    Both streams are written to day partitions, and a report is emitted by the first micro-batch in
    which both sides are available. A stream-stream join would hold all reports for a hot address
    key in one state partition, and salting it would replicate every lookup. A batch join can split
    skewed keys and needs no watermark, so late lookups are never dropped. Of the stored rows, a
    batch shuffles only the lookups for its addresses, the pending reports that match its lookups,
    and duplicates of its own reports.
    """

    _SCHEMA = build_schema(
        *REPORT,
        *ADDRESS_KEY,
        *_LOCATION_COLUMNS,
        "batch",
        id=LongType(),
        batch=LongType(),
    )

    def follow(self, streams: StreamedInputs, inputs: Inputs) -> StreamingQuery:
        lookups_df = streams.lookups().where(F.col("protocol") == "v4")
        return self.start(streams.table("device_v4"), lookups_df)

    def start(self, reports_df: DataFrame, lookups_df: DataFrame) -> StreamingQuery:
        combined_df = reports_df.select(*REPORT, *ADDRESS_KEY).unionByName(
            lookups_df.select("pt", "id", *ADDRESS_KEY, *_LOCATION_COLUMNS),
            allowMissingColumns=True,
        )
        joinable_df = combined_df.dropna(subset=list(ADDRESS_KEY))
        return self._start(joinable_df.writeStream.foreachBatch(self.match_batch))

    def read(self) -> DataFrame:
        return self._located.read().drop("batch")

    def match_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of both streams and emit new matches. Lookups have a null `feed`."""
        arrivals_table = DayTable(self.spark, f"{self.path}/arrivals", self._SCHEMA)
        arrivals_table.append_batch(batch_df, batch_id)
        arrivals_df = arrivals_table.read(collect_distinct_days(batch_df)).where(
            F.col("batch") <= batch_id
        )
        join_key = (*ADDRESS_KEY, "pt")
        is_new = F.col("batch") == batch_id
        is_report = F.isnotnull("feed")
        with staging(self.spark) as stage:
            candidate_lookups_df = prefilter_by_keys(
                arrivals_df.where(~is_report), arrivals_df.where(is_new), join_key
            )
            lookups_df = stage(
                first_per_key(candidate_lookups_df, join_key, ["batch", "id"]).drop(
                    "feed", "id"
                )
            )
            address_hash = F.xxhash64(*join_key)
            report_hash = F.xxhash64(*REPORT)
            matches_new_lookup = KeyFilter.of(
                lookups_df.where(is_new), address_hash
            ).might_contain(address_hash)
            matches_new_report = KeyFilter.of(
                arrivals_df.where(is_new & is_report), report_hash
            ).might_contain(report_hash)
            reports_df = arrivals_df.where(
                is_report & (matches_new_lookup | matches_new_report)
            )
            reports_df = stage(
                reports_df.selectExpr(*REPORT, *ADDRESS_KEY, "batch AS came")
            )
            joined_df = (
                join_salted(reports_df, lookups_df, join_key)
                .groupBy(*self._SCHEMA.names)
                .agg(F.min("came").alias("report_batch"))
            )
            new_matches_df = joined_df.where(
                F.greatest("report_batch", "batch") == batch_id
            )
            self._located.append_batch(new_matches_df, batch_id)

    @property
    def _located(self) -> DayTable:
        return DayTable(self.spark, self.output_path, self._SCHEMA)
