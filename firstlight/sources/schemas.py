"""Declared schemas of the input tables, using the column names of the source files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*names: str, **types: DataType) -> StructType:
    """Build a schema of nullable columns in `names` order, as strings unless set in `types`."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


_LONG = LongType()
_INT = IntegerType()
_BOOLEAN = BooleanType()

_DEVICE_COLUMNS = (
    "id",
    "imei",
    "mid",
    "ip",
    "mac",
    "sn",
    "imsi",
    "oem",
    "product",
    "region",
    "operator",
    "origin_version",
    "resolution",
    "brands",
    "release",
    "language",
    "appversion",
    "sdkversion",
    "plat",
    "platform",
    "devicetype",
    "data_version",
    "apntype",
    "networktype",
    "devicesinfoext",
    "secondoperator",
    "maingid",
    "secondgid",
    "province",
    "provincecode",
    "city",
    "citycode",
)
_NUMBERED_SIM_COLUMNS = ("co1", "co2", "co3", "co4", "co5", "co6")
_NAMED_SIM_COLUMNS = ("sim1_spn", "sim2_spn", "sim2_imsi", "imei2", "esn", "gcmid")
_SPARE_COLUMNS = ("co7", "co8", "co9")
_NUMBERED_REBOOT_COLUMNS = ("co10", "co11", "co12")
_NAMED_REBOOT_COLUMNS = ("rebootsign", "selfsign", "rebootappversion")
_STATUS_COLUMNS = ("up_time", "last_checktime", "istest_device", "is_push", "push_time")
_LOCATION_COLUMNS = (
    "continent_en",
    "continent_zh",
    "country_en",
    "country_zh",
    "province_en",
    "province_zh",
    "ctiy_en",
    "city_zh",
    "country_type",
    "col2",
    "col3",
    "col4",
    "col5",
)
_LONG_FIELDS = {"id": _LONG, "up_time": _LONG, "last_checktime": _LONG}
_INT_FIELDS = {"istest_device": _INT, "is_push": _INT, "battery": _INT}

SCHEMAS = {
    "device_v3": build_schema(
        *_DEVICE_COLUMNS,
        *_NUMBERED_SIM_COLUMNS,
        *_SPARE_COLUMNS,
        *_NUMBERED_REBOOT_COLUMNS,
        *_STATUS_COLUMNS,
        "sim",
        "feed",
        "pt",
        id=_LONG,
    ),
    "device_v4": build_schema(
        *_DEVICE_COLUMNS,
        *_NUMBERED_SIM_COLUMNS,
        *_SPARE_COLUMNS,
        *_NUMBERED_REBOOT_COLUMNS,
        *_STATUS_COLUMNS,
        "battery",
        "feed",
        "pt",
        **_LONG_FIELDS,
        **_INT_FIELDS,
    ),
    "device_v5": build_schema(
        *_DEVICE_COLUMNS,
        *_NUMBERED_SIM_COLUMNS,
        *_SPARE_COLUMNS,
        *_NAMED_REBOOT_COLUMNS,
        *_STATUS_COLUMNS,
        "battery",
        "feed",
        "pt",
        **_LONG_FIELDS,
        **_INT_FIELDS,
    ),
    "device_open": build_schema(
        *_DEVICE_COLUMNS,
        *_NAMED_SIM_COLUMNS,
        *_SPARE_COLUMNS,
        *_NUMBERED_REBOOT_COLUMNS,
        *_STATUS_COLUMNS,
        *_LOCATION_COLUMNS,
        "sender",
        "feed",
        "pt",
        **_LONG_FIELDS,
        istest_device=_BOOLEAN,
        is_push=_BOOLEAN,
        push_time=TimestampNTZType(),
    ),
    "device_geo": build_schema(
        "id",
        "imei",
        "mid",
        "ip",
        *_LOCATION_COLUMNS,
        "push_time",
        "protocol",
        "pt",
        id=_LONG,
    ),
    "imei_history": build_schema(
        "oem", "product", "region", "operator", "imei", "imei2", "pt"
    ),
    "mid_history": build_schema("oem", "product", "region", "operator", "mid", "pt"),
    "legacy_daily": build_schema(
        "oem",
        "product",
        "region",
        "operator",
        "country_en",
        "imei_sum",
        "mid_sum",
        "pt",
        imei_sum=_LONG,
        mid_sum=_LONG,
    ),
    "province_names": build_schema(
        "line_no", "province_zh", "province_en", line_no=_LONG
    ),
    "city_names": build_schema("line_no", "city_zh", "city_en", line_no=_LONG),
    "carrier_names": build_schema("line_no", "mcc_mac", "operator_en", line_no=_LONG),
}

DICTIONARIES = ("province_names", "city_names", "carrier_names")


def dump_table(dump: str) -> str:
    """Return the input table name for a dump ("v3", "v4", "v5" or "open")."""
    return f"device_{dump}"
