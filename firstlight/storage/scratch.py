"""Intermediate tables in the cluster's shared scratch directory, which survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from firstlight.session import is_local
from firstlight.storage.filesystem import resolve_hadoop_path


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (checkpoint_dir or _local_scratch_root()).rstrip("/")


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="firstlight-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/firstlight/{app_id}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a temporary table that is deleted when the application exits.

    Unlike a checkpoint, a table supports column pruning and gives the planner an accurate size.
    """
    spark = frame.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    materialized_df = _write_and_reload(spark, frame, scratch_path)
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `cut_lineage` whose tables are deleted when the block exits.

    This keeps temporary tables from accumulating in loops. They are read back through `spark`,
    which restores adaptive query execution for a stateful stream's micro-batch, whose own session
    has it disabled.
    """
    with staging_folder(spark) as staging_dir:
        yield lambda df: _write_and_reload(
            spark, df, f"{staging_dir}/{uuid.uuid4().hex}"
        )


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch directory path and delete the directory when the block exits."""
    staging_dir = new_scratch_path(spark, "staging")
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def _write_and_reload(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
