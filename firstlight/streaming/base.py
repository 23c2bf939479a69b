"""Shared code for streaming jobs: storage paths, query startup and map-side deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from firstlight.session import JIT_LIMIT_SETTINGS, is_local
from firstlight.sources.inputs import Inputs, StreamedInputs
from firstlight.storage.day_table import empty_frame
from firstlight.storage.filesystem import exists
from firstlight.storage.scratch import new_scratch_path

# An event time more than this many days before delivery is treated as a device clock error.
MAX_LATE_DAYS = 7

_QUERY_START_LOCK = Lock()


class StreamingJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under `path`.

    By default, a job processes all available data and stops. Pass a trigger such as
    `trigger={"processingTime": "5 minutes"}` to keep it running.
    """

    # Defaults that the session can override. State grows with the device count, so keep it on disk.
    SETTINGS: ClassVar[Mapping[str, str]] = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        **JIT_LIMIT_SETTINGS,
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        trigger: Mapping[str, Any] | None = None,
    ):
        self.spark = spark
        self.path = path or new_scratch_path(spark, type(self).__name__)
        self.checkpoint_path = f"{self.path}/checkpoint"
        self.output_path = f"{self.path}/output"
        self._trigger = trigger or {"availableNow": True}

    @abstractmethod
    def follow(self, streams: StreamedInputs, inputs: Inputs) -> StreamingQuery:
        """Start the query on the dumps in `streams`, using the static tables in `inputs`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint_path).trigger(
            **self._trigger
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(_num_state_partitions(self.spark))
        }
        with _default_settings(self.spark, {**self.SETTINGS, **shuffle_settings}):
            return writer.start()

    def _start_appending(self, df: DataFrame) -> StreamingQuery:
        """Append to Spark's file sink, whose metadata log guarantees exactly-once output."""
        return self._start(
            df.writeStream.format("parquet").option("path", self.output_path)
        )

    def _appended(self, schema: StructType) -> DataFrame:
        if not exists(self.spark, self.output_path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.output_path).to(schema)


def deduplicate_within_batches(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, ahead of a `dropDuplicates` on that key.

    Streaming `dropDuplicates` shuffles every row by key, with no map-side deduplication. This step
    reduces skew: a hot key with a third of the rows shuffles only one row in thousands.
    """
    key = list(key)

    def keep_first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(keep_first_rows, stream_df.schema)


def _num_state_partitions(spark: SparkSession) -> int:
    """Return the state partition count: one per core, and at least 200 on a cluster.

    The count is fixed for the life of a checkpoint, so the minimum leaves room to scale out.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, 200)


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset settings. A query copies the session config on start."""
    with _QUERY_START_LOCK:
        unset_names = [name for name in settings if spark.conf.get(name, None) is None]
        for name in unset_names:
            spark.conf.set(name, settings[name])
        try:
            yield
        finally:
            for name in unset_names:
                spark.conf.unset(name)
