"""A merge-on-read table that supports upserts without a full rewrite for every batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firstlight.operators.dedup import last_per_key
from firstlight.operators.key_filter import prefilter_by_keys
from firstlight.storage.day_table import empty_frame
from firstlight.storage.filesystem import list_names
from firstlight.storage.journal import Journal


@dataclass(frozen=True)
class UpsertTable:
    """Holds one row per `key`: the one with the highest `order` values across all upserts.

    Each batch writes only its own rows, as a new Parquet part. Parts are merged on read, and once
    there are `max_parts` of them, the next upsert compacts them into one.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    order: Sequence[str]
    max_parts: int = 16

    def read(self) -> DataFrame:
        return self._winners(self._rows(self._journal.latest().get("parts", [])))

    def look_up(self, keys_df: DataFrame, join_key: Sequence[str]) -> DataFrame:
        """Return the rows that match `keys_df` on `join_key`, a subset of the key columns.

        `keys_df` should be materialized. The table is prefiltered to avoid shuffling other rows.
        """
        stored_df = self._rows(self._journal.latest().get("parts", []))
        return self._winners(prefilter_by_keys(stored_df, keys_df, join_key)).join(
            keys_df, list(join_key), "left_semi"
        )

    def notes(self) -> dict[str, Any]:
        """Return the latest upsert's metadata, such as the input the table covers."""
        return self._journal.latest().get("notes", {})

    def superseded(self) -> list[str]:
        """List part directories replaced by compaction, safe to delete once older readers finish."""
        oldest_active_part = min(self._journal.latest().get("parts", [0]))
        existing_names = set(list_names(self.spark, self.path))
        return [
            self._folder(n)
            for n in range(oldest_active_part)
            if f"part-{n}" in existing_names
        ]

    def upsert(self, df: DataFrame, **metadata: Any) -> None:
        """Insert new keys and update existing ones. The operation is idempotent.

        The rows and `metadata` become visible atomically, only after the write succeeds.
        """
        parts = self._journal.latest().get("parts", [])
        part_number = parts[-1] + 1 if parts else 0
        df = df.to(self.schema)
        if len(parts) >= self.max_parts:
            df, parts = df.union(self._rows(parts)), []
        self._winners(df).write.parquet(self._folder(part_number), mode="overwrite")
        self._journal.save(parts=[*parts, part_number], notes=metadata)

    def _rows(self, parts: list[int]) -> DataFrame:
        if not parts:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))

    def _winners(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, self.order)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/journal")

    def _folder(self, part_number: int) -> str:
        return f"{self.path}/part-{part_number}"
