"""Projections and unions that handle schema drift between sources."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
    return df


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the `columns` that exist in `df`, in the given order, ignoring repeated names."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            _quote_identifier(name)
            for name in dict.fromkeys(columns)
            if name in existing
        )
    )


def pack_struct(columns: Iterable[str]) -> Column:
    """Pack `columns` into a struct, which compares field by field with nulls first."""
    return F.expr(f"struct({', '.join(map(_quote_identifier, columns))})")


def common_column_names(column_lists: Iterable[Sequence[str]]) -> list[str]:
    """Return the column names present in every list, in the order of the first."""
    first, *others = column_lists
    return [name for name in first if all(name in other for other in others)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_allow_missing(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_common_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping only the columns common to all of them."""
    common_cols = set(common_column_names(df.columns for df in dfs))
    return union_all(df.drop(*(set(df.columns) - common_cols)) for df in dfs)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
