"""A full-refresh table where each commit writes a new snapshot alongside the current one."""

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firstlight.storage.day_table import empty_frame
from firstlight.storage.journal import Journal


@dataclass(frozen=True)
class SnapshotTable:
    """Versioned Parquet snapshots with a journal that points to the current one.

    Snapshots are immutable, so commits don't affect active readers. Snapshot directories are
    numbered, and retention of old ones is left to the storage administrator.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        state = self._journal.latest()
        if not state:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{state['snapshot']}"
        )

    def notes(self) -> dict[str, Any]:
        """Return the current snapshot's metadata, such as the input it covers."""
        return self._journal.latest().get("notes", {})

    def commit(self, df: DataFrame, **metadata: Any) -> None:
        """Commit `df` as a new snapshot. Readers see the previous one until the commit succeeds."""
        version = self._journal.latest().get("version", 0) + 1
        snapshot = f"snapshot-{version:06d}-{uuid.uuid4().hex[:8]}"
        df.to(self.schema).write.parquet(f"{self.path}/{snapshot}")
        self._journal.save(version=version, snapshot=snapshot, notes=metadata)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/journal")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Commit `df` to the snapshot table at `path` and read the new snapshot back."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.commit(df)
    return table.read()
