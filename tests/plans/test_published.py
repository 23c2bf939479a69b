"""Tests for the published new-device table."""

from datetime import UTC, datetime

import numpy as np

from firstlight.model import PUBLISHED_NAMES
from firstlight.plans.expected_sql import NEW_DEVICES_CTE
from firstlight.plans.published import PLACEHOLDER_COLUMNS
from firstlight.plans.runs import new_device_detail
from tests.support.compare import run_sql

COLUMNS = """pt imei imei2 ip mac sn imsi oem product region operator origin_version resolution
    brands release language app_version sdk_version operator_name phone_platform device_type
    data_version apn_type network_type devicesinfo_ext second_operator main_gid second_gid province
    province_code city city_code current_spn minor_spn minor_imsi esn col4 col6 col7 col8
    reboot_sign self_sign reboot_app_version up_time last_checktime istest_device is_push push_time
    continent_en continent_zh country_en country_zh province_en province_zh ctiy_en city_zh
    country_type sim2_carrier sim2_mac project_code md5_code seq_row import_time col5 last_ip
    last_mac last_sn last_sim last_time last_resolution last_brands last_release last_language
    last_app_version last_sdk_version last_imsi last_operator_name last_main_gid last_second_gid
    last_second_operator last_imei2 last_sim2_mac last_sim2_carrier last_esn last_current_spn
    last_minor_spn last_minor_imsi last_continent_en last_continent_zh last_country_en
    last_country_zh last_province_en last_province_zh last_ctiy_en last_city_zh
    last_country_type""".split()


def as_record(kept: dict) -> dict:
    check_time = kept["last_checktime"]
    is_valid_timestamp = check_time is not None and check_time < 2**37
    return {
        **{PUBLISHED_NAMES.get(name, name): value for name, value in kept.items()},
        **{
            flag: "FALSE" if kept[flag] == 0 else "TRUE"
            for flag in ("istest_device", "is_push")
        },
        **dict.fromkeys(PLACEHOLDER_COLUMNS, "0"),
        "sim2_mac": kept["secondoperator"],
        "last_checktime": (
            f"{datetime.fromtimestamp(check_time, UTC):%F %T}"
            if is_valid_timestamp
            else None
        ),
    }


def test_new_device_detail_matches_deduplicated_reports(spark, awkward_dir):
    detail_df = new_device_detail(spark, awkward_dir)
    assert detail_df.columns == COLUMNS and len(COLUMNS) == 96
    assert {dtype for _, dtype in detail_df.dtypes} == {"string"}
    actual = [
        row | {"up_time": row["up_time"] and float(np.float32(row["up_time"]))}
        for row in detail_df.toArrow().to_pylist()
    ]
    new_handsets = run_sql(
        awkward_dir, f"WITH {NEW_DEVICES_CTE} FROM new_handsets"
    ).to_pylist()
    expected = [
        {name: record[name] for name in detail_df.columns}
        for record in map(as_record, new_handsets)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
