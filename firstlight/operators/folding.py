"""Pack short string columns into one to avoid 8 to 15 bytes of shuffle overhead per field."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATOR, _NULL = "\x1f", "\x1e"


def pack_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `columns` with the delimited string `_folded`, or the array `_apart` if that is lossy."""
    if not columns:
        return df
    values = F.array(*columns)
    packed = F.array_join(values, _SEPARATOR, _NULL)
    content = F.concat_ws(" ", *columns)
    has_reserved_chars = content.contains(_SEPARATOR) | content.contains(_NULL)
    flagged_df = df.withColumn("_plain", F.is_valid_utf8(content) & ~has_reserved_chars)
    packed_cols = {
        "_folded": F.when(F.col("_plain"), packed),
        "_apart": F.when(~F.col("_plain"), values),
    }
    return flagged_df.withColumns(packed_cols).drop("_plain", *columns)


def unpack_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse `pack_text_columns`, appending the restored columns at the end."""
    if not columns:
        return df

    def to_struct(values: Column) -> Column:
        return F.struct(*(values[i].alias(name) for i, name in enumerate(columns)))

    parts = F.transform(
        F.split("_folded", _SEPARATOR), lambda text: F.when(text != _NULL, text)
    )
    # Unpacking in a separate operator keeps the surrounding generated code small enough to compile.
    fields = F.inline(F.transform(F.array(F.coalesce("_apart", parts)), to_struct))
    return df.select("*", fields).drop("_folded", "_apart")
