"""Persistent job state, such as the last completed day."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from firstlight.storage.filesystem import create_text_atomically, list_names, read_text


@dataclass(frozen=True)
class Journal:
    """An append-only log of small versioned JSON files. The latest holds the current state.

    Existing files are never modified, so an interrupted save can't lose the previous state.
    """

    spark: SparkSession
    path: str

    def latest(self) -> dict[str, Any]:
        """Return the most recently saved state, or an empty dict if there is none."""
        version = self._last_number()
        return json.loads(read_text(self.spark, self._file(version))) if version else {}

    def save(self, **state: Any) -> None:
        create_text_atomically(
            self.spark, self._file(self._last_number() + 1), json.dumps(state)
        )

    def _last_number(self) -> int:
        state_files = [
            name for name in list_names(self.spark, self.path) if name.endswith(".json")
        ]
        return int(state_files[-1].removesuffix(".json")) if state_files else 0

    def _file(self, version: int) -> str:
        return f"{self.path}/{version:09d}.json"
