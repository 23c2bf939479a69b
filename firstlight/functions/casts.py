"""Safe casts that align column types across dumps without failing on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

# Types of the numeric columns in the detail table. Downstream consumers expect 32-bit floats for
# the epoch timestamps, although these are only accurate to about two minutes.
NUMERIC_TYPES = {
    "up_time": "float",
    "last_checktime": "float",
    "istest_device": "int",
    "is_push": "int",
}

# Stricter than Spark's float cast, which also accepts "NaN", "inf", "0x1p3" and "7d".
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def to_number(field: StructField, target_type: str) -> Column:
    """Cast the column to the numeric `target_type`, returning null for unparseable strings."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        value = F.when(value.rlike(_DECIMAL_PATTERN), value)
    return value.try_cast(target_type)


def format_timestamp(field: StructField) -> Column:
    """Format a timestamp column as `yyyy-MM-dd HH:mm:ss`, leaving string columns unchanged."""
    if isinstance(field.dataType, StringType):
        return F.col(field.name)
    return F.substring_index(F.col(field.name).cast("string"), ".", 1)
