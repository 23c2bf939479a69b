"""Step 4: transform the new devices into the two tables that downstream systems read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.functions.clock import format_epoch_seconds
from firstlight.functions.formats import INVALID_VALUE
from firstlight.functions.identifiers import project_code
from firstlight.model import PUBLISHED_DIMENSIONS, PUBLISHED_NAMES
from firstlight.operators.columns import select_existing, union_allow_missing
from firstlight.operators.folding import pack_text_columns, unpack_text_columns

# Columns of the new-device table that are populated downstream; they default to "0".
PLACEHOLDER_COLUMNS = (
    "project_code",
    "md5_code",
    "seq_row",
    "import_time",
    "col5",
    "last_ip",
    "last_mac",
    "last_sn",
    "last_sim",
    "last_time",
    "last_resolution",
    "last_brands",
    "last_release",
    "last_language",
    "last_app_version",
    "last_sdk_version",
    "last_imsi",
    "last_operator_name",
    "last_main_gid",
    "last_second_gid",
    "last_second_operator",
    "last_imei2",
    "last_sim2_mac",
    "last_sim2_carrier",
    "last_esn",
    "last_current_spn",
    "last_minor_spn",
    "last_minor_imsi",
    "last_continent_en",
    "last_continent_zh",
    "last_country_en",
    "last_country_zh",
    "last_province_en",
    "last_province_zh",
    "last_ctiy_en",
    "last_city_zh",
    "last_country_type",
)

RESULT_KEY = ("pt", *PUBLISHED_DIMENSIONS)


def build_device_records(handsets: DataFrame) -> DataFrame:
    """Convert clean, deduplicated reports to the new-device schema: all strings, no install id."""
    string_columns = {
        "up_time": F.col("up_time").cast("string"),
        "last_checktime": format_epoch_seconds("last_checktime"),
        "istest_device": _format_flag("istest_device"),
        "is_push": _format_flag("is_push"),
        "sim2_mac": F.col("secondoperator"),
    }
    placeholders = dict.fromkeys(PLACEHOLDER_COLUMNS, F.lit(INVALID_VALUE))
    records = handsets.drop("mid", "feed", "id").withColumns(
        string_columns | placeholders
    )
    return records.withColumnsRenamed(PUBLISHED_NAMES)


def count_new_devices(devices: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `imei_sum` and `mid_sum` per group. Null-id installs are grouped but not counted."""
    return devices.groupBy(*group_cols).agg(
        F.count("imei2").alias("imei_sum"), F.count("mid").alias("mid_sum")
    )


def count_handsets_and_installs(
    handsets: DataFrame, installs: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count handsets and installs for each group in either input, in a single aggregation."""
    return count_new_devices(
        union_allow_missing(
            [
                select_existing(handsets, (*group_cols, "imei2")),
                select_existing(installs, (*group_cols, "mid")),
            ]
        ),
        group_cols,
    )


def daily_counts(handsets: DataFrame, installs: DataFrame) -> DataFrame:
    """Count handsets and installs by day and the 24 dimensions, rebalancing the output by day."""
    renamed_dfs = (
        df.withColumnsRenamed(PUBLISHED_NAMES) for df in (handsets, installs)
    )
    packed_dfs = (pack_text_columns(df, PUBLISHED_DIMENSIONS) for df in renamed_dfs)
    counts = count_handsets_and_installs(*packed_dfs, ("pt", "_folded", "_apart")).hint(
        "rebalance", "pt"
    )
    return unpack_text_columns(counts, PUBLISHED_DIMENSIONS).select(
        *RESULT_KEY, "imei_sum", "mid_sum", project_code().alias("project_code")
    )


def build_paired_counts(handsets: DataFrame, installs: DataFrame) -> DataFrame:
    """Build the daily result in the legacy format: a full join of handset and install counts.

    Unmatched rows have null for the other count, and groups with a null join key never match.
    """
    grouped_handsets, grouped_installs = (
        df.withColumnsRenamed(PUBLISHED_NAMES).groupBy(*RESULT_KEY)
        for df in (handsets, installs)
    )
    return (
        grouped_handsets.agg(F.count("imei2").alias("imei_sum"))
        .join(
            grouped_installs.agg(F.count("mid").alias("mid_sum")),
            list(RESULT_KEY),
            "full",
        )
        .withColumn("project_code", project_code())
    )


def _format_flag(column: str) -> Column:
    """Map 0 to "FALSE" and any other value, including null, to "TRUE"."""
    return F.when(F.col(column) == 0, "FALSE").otherwise("TRUE")
