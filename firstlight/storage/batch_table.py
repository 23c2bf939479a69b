"""A streaming sink table with exactly-once appends."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from firstlight.storage.day_table import empty_frame
from firstlight.storage.filesystem import exists


@dataclass(frozen=True)
class BatchTable:
    """Parquet files under `<path>/batch=<id>`, so a replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        writer = df.to(self.schema).withColumn("batch", F.lit(batch_id)).write
        writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy="batch")

    def read(self, batch_ids: range | None = None) -> DataFrame:
        """Read the rows for a range of batch IDs (all batches by default)."""
        if not exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        read_schema = StructType([*self.schema, StructField("batch", LongType())])
        df = self.spark.read.schema(read_schema).parquet(self.path)
        if batch_ids is not None:
            df = df.where(F.col("batch").between(batch_ids.start, batch_ids.stop - 1))
        return df.drop("batch")
