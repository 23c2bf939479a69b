"""A table partitioned by day, where each partition can be overwritten independently."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstlight.days import valid_day
from firstlight.session import run_concurrently
from firstlight.sources.files import resolve_provider
from firstlight.storage.filesystem import exists, first_file, list_names

_CODEC_SETTING = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class DayTable:
    """A table stored under `<path>/pt=<day>`. `schema` includes `pt`, always read as a string.

    Writes use Spark's dynamic partition overwrite: files are staged in a hidden directory and
    committed when the job succeeds, so a failed write leaves existing partitions unchanged.

    Parquet files are compressed with Zstandard unless the session sets a codec, because Spark's
    default compresses the digit strings in identifiers poorly.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the partitions for `days` (all by default), listing only their directories."""
        requested_paths = [self.path] if days is None else map(self._folder, days)
        existing_paths = [path for path in requested_paths if exists(self.spark, path)]
        if not existing_paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.path)
        return reader.load(
            existing_paths, resolve_provider(self.file_format), self.schema
        ).to(self.schema)

    def stored_days(self) -> list[str]:
        """Return the days that have a partition directory, in ascending order."""
        names = list_names(self.spark, self.path)
        return [name.removeprefix("pt=") for name in names if name.startswith("pt=")]

    def before(self, day: str) -> DataFrame:
        """Read the partitions strictly before `day`, pruning all others."""
        return self.read().where(F.col("pt") < day)

    def write(self, df: DataFrame) -> None:
        """Overwrite every partition present in `df`.

        Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        """
        self._overwrite(df.to(self.schema).hint("rebalance", "pt"))

    def replace(self, df: DataFrame, days: Sequence[str]) -> None:
        """Overwrite the partitions for `days` from `df`, clearing those it has no rows for."""
        if len(days) > 1:
            df = (
                df.where(F.col("pt").isin(*days))
                .to(self.schema)
                .hint("rebalance", "pt")
            )
        self.replace_unshuffled(df, days)

    def replace_unshuffled(self, df: DataFrame, days: Sequence[str]) -> None:
        """Like `replace`, for data already clustered by day. Each task writes one file per day."""
        old_files = {day: first_file(self.spark, self._folder(day)) for day in days}
        filtered_df = df.where(F.col("pt").isin(*days)).to(self.schema)
        # Spark sorts by the partition column before writing, unless that column is a constant.
        self._overwrite(
            filtered_df.withColumn("pt", F.lit(days[0]))
            if len(days) == 1
            else filtered_df
        )
        # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
        self.clear(
            [
                day
                for day, file in old_files.items()
                if file and exists(self.spark, file)
            ]
        )

    def rewrite(self, df: DataFrame, days: Sequence[str]) -> None:
        """Like `replace`, for data scanned from day-partitioned tables, including this one.

        Each partition is written separately to avoid a shuffle or sort.
        """
        run_concurrently(
            self.spark, *(partial(self.replace, df, [day]) for day in days)
        )

    def clear(self, days: Sequence[str]) -> None:
        """Truncate the partitions for `days`."""
        for day in days:
            empty_df = empty_frame(self.spark, self.schema).drop("pt")
            empty_df.write.save(
                self._folder(day), resolve_provider(self.file_format), mode="overwrite"
            )

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch under `pt=<day>/batch=<id>`. A replay overwrites its own partitions.

        Only for tables written exclusively in micro-batches. The schema must include `batch`.
        """
        batch_df = df.withColumn("batch", F.lit(batch_id)).to(self.schema)
        self._overwrite(batch_df.hint("rebalance", "pt"), "batch")

    def register(self, name: str) -> None:
        """Register the external table `name` in the catalog and recover its partitions."""
        catalog = self.spark.catalog
        if not catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({self.schema.toDDL()}) "
                f"USING {resolve_provider(self.file_format)} PARTITIONED BY (pt) LOCATION :path",
                args={"name": name, "path": self.path},
            )
        if exists(self.spark, self.path):
            catalog.recoverPartitions(name)

    def _overwrite(self, df: DataFrame, *subpartition_columns: str) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            "pt", *subpartition_columns
        )
        if self.file_format == "parquet":
            writer = writer.option(
                "compression", self.spark.conf.get(_CODEC_SETTING, "zstd")
            )
        writer.save(self.path, resolve_provider(self.file_format), mode="overwrite")

    def _folder(self, day: str) -> str:
        return f"{self.path}/pt={valid_day(day)}"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    return spark.range(0).limit(0).drop("id").to(schema)
