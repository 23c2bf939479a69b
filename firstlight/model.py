"""Data model constants shared by all jobs: keys, dimensions and column names."""

# First day computed from dumps. The legacy key histories are complete through the previous day;
# any entries they hold from this day on are leftovers from a failed run.
FIRST_DAY = "2017-02-07"

# Unique key and sort order for reports. Rows with the same key are duplicates.
REPORT = ("pt", "feed", "id")

# Manufacturer, model, and the sales region and channel that a firmware was built for.
PROJECT_KEY = ("oem", "product", "region", "operator")
PRODUCT_KEY = ("oem", "product")

# Keys of the two entities that are counted. `imei2` is the larger IMEI of the ordered pair; `mid`
# is the install id, which is regenerated on a factory reset.
HANDSET_KEY = (*PROJECT_KEY, "imei2")
DEVICE_KEY = (*PROJECT_KEY, "mid")
HISTORY_KEYS = {"imei": HANDSET_KEY, "mid": DEVICE_KEY}

# A report joins to its location lookup on address, protocol and day.
ADDRESS_KEY = ("imei", "mid", "ip")
LOOKUP_KEY = (*ADDRESS_KEY, "protocol", "pt")

LOCATION_COLUMNS = (
    "continent_en",
    "continent_zh",
    "country_en",
    "country_zh",
    "province_en",
    "province_zh",
    "city_en",
    "city_zh",
    "country_type",
)

# The 24 columns that activation counts are grouped by.
DIMENSIONS = (
    *PROJECT_KEY,
    "origin_version",
    "resolution",
    "brands",
    "release",
    "language",
    "appversion",
    "sdkversion",
    "sim1_carrier",
    "platform",
    "devicetype",
    *LOCATION_COLUMNS,
    "data_version",
)

# Maps the source column names used by some dumps to their standard names.
STANDARD_NAMES = {
    "co1": "sim1_spn",
    "co2": "sim2_spn",
    "co3": "sim2_imsi",
    "co4": "imei2",
    "co5": "esn",
    "co6": "gcmid",
    "co10": "rebootsign",
    "co11": "selfsign",
    "co12": "rebootappversion",
    "plat": "sim1_carrier",
    "ctiy_en": "city_en",
}

# Maps standard names to the published names that consumers expect (including the `ctiy_en` typo).
PUBLISHED_NAMES = {
    "apntype": "apn_type",
    "appversion": "app_version",
    "city_en": "ctiy_en",
    "citycode": "city_code",
    "co7": "col6",
    "co8": "col7",
    "co9": "col8",
    "devicesinfoext": "devicesinfo_ext",
    "devicetype": "device_type",
    "gcmid": "col4",
    "maingid": "main_gid",
    "networktype": "network_type",
    "platform": "phone_platform",
    "provincecode": "province_code",
    "rebootappversion": "reboot_app_version",
    "rebootsign": "reboot_sign",
    "sdkversion": "sdk_version",
    "secondgid": "second_gid",
    "secondoperator": "second_operator",
    "selfsign": "self_sign",
    "sim1_carrier": "operator_name",
    "sim1_spn": "current_spn",
    "sim2_imsi": "minor_imsi",
    "sim2_spn": "minor_spn",
}
PUBLISHED_DIMENSIONS = tuple(PUBLISHED_NAMES.get(name, name) for name in DIMENSIONS)

# The feeds of each dump. The "open" dump comes from third parties and has its own location data.
FEEDS = {
    "v3": ("v3",),
    "v4": ("v4_main", "v4_old", "v4_pad", "v4_other"),
    "v5": ("v5",),
    "open": ("open",),
}
DUMPS = tuple(FEEDS)

# Dumps whose reports get their location from a lookup.
PROTOCOLS = ("v3", "v4", "v5")

# Dumps that store times and flags as numbers.
NUMERIC_DUMPS = ("v4", "v5")

# An IMEI reported by at least this many installs is considered cloned.
CLONE_INSTALL_THRESHOLD = 5
