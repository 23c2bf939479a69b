"""Small input tables for tests. All identifiers, addresses and garbled text are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstlight.days import add_days, day_range
from firstlight.model import DUMPS, FEEDS, REPORT, STANDARD_NAMES
from firstlight.sources.schemas import SCHEMAS

PROJECT_A = {"oem": "Acme", "product": "A1", "region": "north", "operator": "retail"}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow so that it runs without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table from rows keyed by standard column names; missing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        {column: row.get(STANDARD_NAMES.get(column, column)) for column in schema.names}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir`; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def report(number: int, pt: str = "2017-02-07", **values) -> dict:
    """Build a protocol 4 report, overriding the defaults with `values`."""
    defaults = {
        "feed": "v4_main",
        "imei": "1" * 15,
        "mid": "m",
        "ip": "10.0.0.1",
        **PROJECT_A,
    }
    return {"id": number, "pt": pt, **defaults, **values}


def values_of(row: dict, columns: Iterable[str]) -> tuple:
    return tuple(row[name] for name in columns)


def group_by_key(
    rows: Iterable[dict], key_columns: Sequence[str]
) -> dict[tuple, list[dict]]:
    """Group rows by `key_columns`, preserving input order and dropping keys that contain nulls."""
    groups = {}
    for row in rows:
        groups.setdefault(values_of(row, key_columns), []).append(row)
    return {key: group for key, group in groups.items() if None not in key}


def midnight_timestamp(day: str) -> int:
    return int(datetime.fromisoformat(day).replace(tzinfo=UTC).timestamp())


def make_valid_imei(number: int) -> str:
    payload = f"{number + 10**9:014d}"
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(payload)
    )
    return payload + str(-sum(map(int, luhn_digits)) % 10)


_LINE_BREAKS = ["\n", "\r\n", "\r", "\x85", "\u2028", "\u2029", "\n\n"]
_CITIES = [
    "青石市",
    "青山市",
    "白石市",
    "青市",
    "青石城市",
    "𠀀石市",
    "石",
    "Old Town",
    "café",
]
_CARRIERS = ["46001", "46005", "46007", "80101", "80202"]
_CHOICES = {
    "origin_version": ["V1", "V2", "V3", "V4", "V5", "V6", "V7"],
    "resolution": [
        "720#1280",
        "1080#19200",
        "lcd 480#800 px",
        "12#34",
        "７２０#１２８０",
    ],
    "brands": [
        *_CARRIERS,
        "中国移动中国电信",
        "x未知",
        "优友",
        "460011234567890",
        "1234567",
        "A b",
    ],
    "secondoperator": _CARRIERS,
    "sim1_carrier": ["Own", "Other"],
    "language": ["qa_XZ", "qb_xy", "qa"],
    "sdkversion": ["22", "7", "123"],
    "devicetype": ["phone", "pad"],
    "networktype": ["WIFI", "4G"],
    "province": ["青山省", "a b-c", "��", "$1|2"],
    "city": _CITIES,
}
_PLACE_CHOICES = {
    "continent_en": ["East", "West"],
    "country_en": ["Aland", "Borland", "Corland"],
    "province_en": ["Hill", "Dale"],
    "province_zh": ["青山省", "白水省", "无名省"],
    "city_en": ["Bluestone", "Elsewhere"],
    "city_zh": _CITIES,
    "country_type": ["home", "abroad"],
}
_PLAIN_COLUMNS = (
    "release",
    "appversion",
    "platform",
    "data_version",
    "apntype",
    "devicesinfoext",
    "maingid",
    "secondgid",
    "provincecode",
    "citycode",
    "sim1_spn",
    "sim2_spn",
    "sim2_imsi",
    "esn",
    "gcmid",
    "co7",
    "co8",
    "co9",
    "rebootsign",
    "selfsign",
    "rebootappversion",
)


class EdgeCaseFleet:
    """A small random device fleet with frequent key collisions and some dirty data in every column.

    One calendar day has no reports, another has no geolocated reports, and the history has a
    one-week gap.
    """

    DAYS = [day for day in day_range("2017-02-07", "2017-02-26") if day != "2017-02-09"]

    def __init__(self, seed: int = 0, reports: int = 1200, days: list[str] = DAYS):
        self._random = random.Random(seed)
        self._days = days
        self.tables = {name: [] for name in SCHEMAS}
        self._devices = [self._new_device(number) for number in range(reports // 6)]
        for number in range(reports):
            self._add_report(number)
        self._add_histories()
        self._add_dictionaries()
        for rows in self.tables.values():
            self._random.shuffle(rows)

    def reports(self, dumps: Sequence[str] = DUMPS) -> list[dict]:
        """Return all rows of `dumps` sorted by day, feed and id, including duplicates."""
        rows = (row for dump in dumps for row in self.tables[f"device_{dump}"])
        return sorted(rows, key=lambda row: values_of(row, REPORT))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _dirty(self, text: str | None, probability: float = 0.1) -> str | None:
        if text is None or not self._chance(probability):
            return text
        with_line_break = text + self._random.choice(_LINE_BREAKS)
        return self._random.choice(
            [None, None, "", "0", "null", f" {text}", text.upper(), with_line_break]
        )

    def _draw(self, choices: dict[str, list[str]]) -> dict:
        return {
            name: self._dirty(self._random.choice(values))
            for name, values in choices.items()
        }

    def _add(self, table: str, row: dict) -> None:
        self.tables[table] += [row] * (3 if self._chance(0.05) else 1)

    def _project(self) -> dict:
        choice = self._random.choice
        return {
            "oem": choice(["Acme", "Acme", "Bolt", "Čedar"]),
            "product": choice(["A1", "A_1", "B2"]),
            "region": choice(["north", "north", "1_north"]),
            "operator": "retail",
        }

    def _new_device(self, number: int) -> dict:
        choice = self._random.choice
        randrange = self._random.randrange
        factory_defaults = [make_valid_imei(0), "0" * 15, "1" * 14 + "2"]
        return {
            **self._project(),
            "imei": choice([make_valid_imei(randrange(250))] * 8 + factory_defaults),
            "imei2": choice([None, "", make_valid_imei(randrange(400))]),
            "mid": f"m{randrange(10**6):x}" if number % 9 else "shared",
            "ip": f"10.0.{randrange(4)}.{randrange(200)}" if number % 3 else "10.9.9.9",
            "mac": f"02:00:00:00:0{randrange(2)}:{randrange(200):02x}",
            "sn": f"SN{randrange(300)}",
        }

    def _clock(self, day: str) -> int | None:
        choice = self._random.choice
        start = midnight_timestamp(day)
        if self._chance(0.1):
            boundaries = [
                start - 7 * 86400,
                start - 7 * 86400 - 1,
                start + 86399,
                start + 86400,
            ]
            return choice([None, 0, -5, 2**52 + 1, *boundaries])
        return (
            start
            - choice([0, 0, 0, 0, 1, 3]) * 86400
            + choice([0, 0, 1800, 3599, 3600, 3601])
        )

    def _add_report(self, number: int) -> None:
        choice = self._random.choice
        dump = choice(["v3", "v4", "v4", "v4", "v5", "open"])
        day = choice(self._days[:2] if self._chance(0.3) else self._days)
        device = choice(self._devices) | (self._project() if self._chance(0.05) else {})
        if device["imei2"] and self._chance(0.3):
            device["imei"], device["imei2"] = device["imei2"], device["imei"]
        received_at = datetime.fromisoformat(day) + timedelta(
            seconds=number, microseconds=number % 2
        )
        row = {
            **{name: self._dirty(value, 0.04) for name, value in device.items()},
            **{name: self._dirty(name, 0.03) for name in _PLAIN_COLUMNS},
            **self._draw(_CHOICES),
            "pt": day,
            "feed": choice(FEEDS[dump]),
            "id": number * 10_000 - 50_000,
            "imsi": self._dirty(choice(_CARRIERS) + "0123456789"),
            "up_time": self._clock(day),
            "last_checktime": self._clock(day),
            "istest_device": (
                choice([1, 2]) if self._chance(0.01) else choice([0] * 9 + [None])
            ),
            "is_push": choice([0, 1, 2, None]),
            "push_time": self._dirty(
                choice([f"{received_at:%F %T}"] * 9 + ["2017-02-30 25:00:00"])
            ),
        }
        if dump == "v3":
            for name in ("up_time", "last_checktime", "istest_device", "is_push"):
                text = "n/a" if row[name] is None else str(row[name])
                row[name] = choice([text] * 6 + [f" {text} ", "", None])
        if dump == "open":
            flags = {name: row[name] for name in ("istest_device", "is_push")}
            flags = {
                name: None if flag is None else bool(flag)
                for name, flag in flags.items()
            }
            row |= {
                **flags,
                **self._place(),
                "push_time": choice([received_at] * 9 + [None]),
            }
        if dump != "open" and day != "2017-02-12":
            self._add_lookups(row, dump)
        if dump != "open" or day != "2017-02-12":
            self._add(f"device_{dump}", row)

    def _place(self) -> dict:
        return {
            **self._draw(_PLACE_CHOICES),
            "continent_zh": "东洲",
            "country_zh": "甲国",
        }

    def _add_lookups(self, row: dict, protocol: str) -> None:
        choice = self._random.choice
        for _ in range(choice([0, 1, 1, 1, 1, 1, 2, 3])):
            lookup = {name: row[name] for name in ("pt", "imei", "mid", "ip")}
            key_mismatches = [
                {"pt": add_days(row["pt"], 2)},
                {"protocol": "v5"},
                {"ip": None},
            ]
            overrides = choice(key_mismatches) if self._chance(0.15) else {}
            lookup_id = len(self.tables["device_geo"]) * choice([1, -1])
            lookup |= {
                "protocol": protocol,
                "id": lookup_id,
                **self._place(),
                **overrides,
            }
            self._add("device_geo", lookup)

    def _add_histories(self) -> None:
        choice = self._random.choice
        history_days = day_range("2016-12-28", "2017-01-08") + day_range(
            "2017-01-16", "2017-02-10"
        )
        inactive_devices = [
            self._new_device(number) for number in range(len(self._devices) * 2)
        ]
        for device in inactive_devices + self._random.choices(
            self._devices, k=len(self._devices) // 2
        ):
            imei_pair = sorted([device["imei"], device["imei2"] or device["imei"]])
            row = {**device, "imei": imei_pair[0], "imei2": imei_pair[1]}
            row = {name: self._dirty(value, 0.03) for name, value in row.items()}
            for table in ("imei_history", "mid_history"):
                self._add(
                    table, row | {"pt": choice(history_days + ["2017-02-01"] * 5)}
                )
        for day in self._random.choices(["2017-02-06", *self._days[1:]], k=80):
            project = {
                name: self._dirty(value) for name, value in self._project().items()
            }
            self._add(
                "legacy_daily",
                {**project, "pt": day, "imei_sum": choice([None, 0, 1, 5])},
            )

    def _add_dictionaries(self) -> None:
        entries_by_table = {
            "province_names": [
                ("青山省", "Old"),
                ("白水省", ""),
                ("青山省", "Hill"),
                (" 无名省", "X"),
            ],
            "city_names": [
                ("青石市", "Blue"),
                ("青石市", "Bluestone"),
                ("青石市", "Bluestone"),
                ("白石市", "Whitestone"),
                ("白", ""),
            ],
            "carrier_names": [
                ("46001", "One"),
                ("46001", None),
                ("46005", None),
                ("46005", "Five"),
                ("46007", ""),
                (None, "Nobody"),
                ("80101", "Far"),
                ("80101", "Farther"),
                (None, None),
            ],
        }
        for name, entries in entries_by_table.items():
            for line_no, entry in enumerate(entries, 1):
                self.tables[name].append(
                    dict(zip(SCHEMAS[name].names, (line_no, *entry)))
                )
