"""Synthetic reports padded with large random notes, so that each shuffle of them is measurable."""

import random
from pathlib import Path

from tests.support.tables import report, make_valid_imei, write_inputs

DAYS = ["2017-02-07", "2017-02-08"]
NUM_REPORTS = 600
NOTES_BYTES = NUM_REPORTS * 8000
IMEI_BYTES = NUM_REPORTS * 4000

BROADCAST_DICTIONARIES_ONLY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "4k",
}


def write_wide_inputs(data_dir: Path) -> str:
    """Write one geolocated report per device; one in fifty matches the only carrier entry."""
    rng = random.Random(0)
    reports = [
        report(
            report_id,
            DAYS[report_id % 2],
            imei=make_valid_imei(report_id),
            mid=rng.randbytes(32).hex(),
            brands="46001" if report_id % 100 < 2 else "46000",
            devicesinfoext=rng.randbytes(NOTES_BYTES // NUM_REPORTS // 2).hex(),
        )
        for report_id in range(NUM_REPORTS)
    ]
    lookups = [{**row, "protocol": "v4"} for row in reports]
    carriers = [{"line_no": 1, "mcc_mac": "46001", "operator_en": "Renamed"}]
    return write_inputs(
        data_dir, device_v4=reports, device_geo=lookups, carrier_names=carriers
    )


def write_long_key_inputs(data_dir: Path) -> str:
    """Write one geolocated report per device, with an IMEI long enough to dominate shuffle size."""
    rng = random.Random(0)
    imeis = (
        rng.randbytes(IMEI_BYTES // NUM_REPORTS // 2).hex() for _ in range(NUM_REPORTS)
    )
    reports = [
        report(report_id, DAYS[report_id % 2], imei="0", imei2=imei, mid=str(report_id))
        for report_id, imei in enumerate(imeis)
    ]
    lookups = [{**row, "protocol": "v4"} for row in reports]
    return write_inputs(data_dir, device_v4=reports, device_geo=lookups)
