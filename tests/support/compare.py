"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from firstlight.sources.schemas import SCHEMAS
from tests.support.tables import make_df


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run `sql` in DuckDB with the input tables in `data_dir` and any extra `tables` as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql).arrow())


def sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, ignoring small floating-point differences when sorting."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    for got, wanted in zip(sorted_tuples(actual), sorted_tuples(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, sql))


def evaluate(
    spark: SparkSession, expression: Column, field_ddl: str, values: Iterable
) -> dict:
    """Map each value to the result of `expression`, using `field_ddl` as the one-column schema."""
    df = make_df(spark, field_ddl, [(value,) for value in values])
    return dict(df.select("*", expression).collect())


def get_file_mtimes(table_path: str, *days: str) -> dict[Path, int]:
    """Return file modification times for a table, or only its partitions for `days` if given."""
    directories = [Path(table_path, f"pt={day}") for day in days] or [Path(table_path)]
    return {
        file: file.stat().st_mtime_ns
        for directory in directories
        for file in directory.rglob("*")
    }


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
