"""Helpers for reading files with a declared schema, in any of Spark's self-describing formats."""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.session import run_concurrently
from firstlight.storage.scratch import cut_lineage

# Spark 4 ships its Avro support in the core jars; only the short name needs an extra package.
_PROVIDERS = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}

# Part files from the same Spark write have its UUID in their names and share a schema.
_PART_FILE_PATTERN = re.compile(
    r"part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$"
)


def resolve_provider(file_format: str) -> str:
    """Return the name to pass to Spark's `format()` for "parquet", "orc", "avro" and so on."""
    return _PROVIDERS.get(file_format, file_format)


def list_input_files(df: DataFrame) -> list[str]:
    return sorted(map(unquote, df.inputFiles()))


def parse_partition_values(file: str) -> dict[str, str]:
    """Parse the Hive-style `name=value` partition directories in a file's path."""
    return dict(re.findall(r"/(\w+)=([^/]*)(?=/)", file))


def group_files_by_schema(
    spark: SparkSession, files: Iterable[str], file_format: str
) -> dict[frozenset[str], list[str]]:
    """Group `files` by their lowercased data and partition column names.

    Spark infers the schema from one file and silently reads columns missing from others as null.
    """
    files_by_write = defaultdict(list)
    for file in files:
        files_by_write[_PART_FILE_PATTERN.sub(r"\1", file)].append(file)

    def read_column_names(file: str) -> frozenset[str]:
        data_columns = spark.read.load(file, resolve_provider(file_format)).columns
        return frozenset(
            name.lower() for name in (*data_columns, *parse_partition_values(file))
        )

    column_sets = run_concurrently(
        spark,
        *(
            partial(read_column_names, part_files[0])
            for part_files in files_by_write.values()
        ),
    )
    files_by_columns = defaultdict(list)
    for columns, part_files in zip(column_sets, files_by_write.values()):
        files_by_columns[columns] += part_files
    return files_by_columns


def read_dictionary(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read two-column (key, value) files as (`line_no`, `dict_key`, `dict_value`).

    Rows are numbered by file path, then by position in the file. The unpartitioned window is safe
    because a manually maintained dictionary fits in one task.
    """
    df = spark.read.load(path, resolve_provider(file_format))
    if len(df.columns) != 2:
        raise ValueError(
            f"{path} should hold a key and a value, not {', '.join(df.columns)}"
        )
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    indexed_df = df.select(position, "*").toDF("place", "dict_key", "dict_value")
    line_no = F.row_number().over(Window.orderBy("place")).cast("long").alias("line_no")
    string_columns = (F.col(name).cast("string") for name in ("dict_key", "dict_value"))
    return cut_lineage(indexed_df.select(line_no, *string_columns))
