import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firstlight.operators.columns import MissingColumnsError
from firstlight.plans.unify import UNIFIED_COLUMNS, unify_device_reports
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import SCHEMAS
from tests.support.compare import sorted_tuples
from tests.support.tables import make_arrow_table, report, write_inputs


def test_declared_schemas_match_sample_tables(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    for name in SCHEMAS:
        assert dict(inputs.table(name).dtypes) == dict(inputs.as_stored(name).dtypes)


def test_read_is_case_insensitive_and_ignores_undeclared_columns(spark, tmp_path):
    data_dir = write_inputs(tmp_path)
    table = make_arrow_table("device_v4", [report(1, imei2="second")])
    uppercase_table = table.rename_columns(
        [name.upper() for name in table.column_names]
    )
    pq.write_table(
        uppercase_table.append_column("extra", pa.array([1])),
        tmp_path / "device_v4.parquet",
    )
    dump_df = Inputs(spark, data_dir).dumps(["v4"])["v4"]
    assert dump_df.first().imei2 == "second"
    assert "extra" not in dump_df.columns


@pytest.mark.parametrize(
    "table, column, named",
    [
        ("device_v5", "co4", "imei2"),
        ("device_open", "oem", "oem"),
        ("device_geo", "ip", "ip"),
    ],
)
def test_missing_required_column_raises_descriptive_error(
    spark, tmp_path, table, column, named
):
    data_dir = write_inputs(tmp_path)
    pq.write_table(
        make_arrow_table(table, []).drop_columns(column), tmp_path / f"{table}.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match=f"{table} lacks required columns: {named}"
    ):
        unify_device_reports(spark, data_dir)


def test_optional_column_missing_from_one_dump_is_dropped(spark, tmp_path):
    data_dir = write_inputs(tmp_path)
    pq.write_table(
        make_arrow_table("device_v3", []).drop_columns("co7"),
        tmp_path / "device_v3.parquet",
    )
    assert set(UNIFIED_COLUMNS) - set(
        unify_device_reports(spark, data_dir).columns
    ) == {"co7"}


def test_open_days_include_days_without_reports(spark, few_days_dir):
    inputs = Inputs(spark, few_days_dir)
    assert set(inputs.open_days()) - set(inputs.delivered_days()) == {"2017-02-09"}


def test_two_column_dictionary_gets_line_numbers_in_file_order(spark, tmp_path):
    folder = tmp_path / "city_names.parquet"
    folder.mkdir()
    pq.write_table(
        pa.table({"zh": ["z", None], "en": ["", " a"]}), folder / "1.parquet"
    )
    pq.write_table(
        pa.table({"zh": ["z", "b", "a"], "en": ["last"] * 3}), folder / "2.parquet"
    )
    assert sorted_tuples(Inputs(spark, str(tmp_path)).dictionary("city_names")) == [
        (1, "z", ""),
        (2, None, " a"),
        (3, "z", "last"),
        (4, "b", "last"),
        (5, "a", "last"),
    ]


def test_input_is_pending_only_after_its_latest_day(spark, tmp_path):
    reports = [report(1, "2017-02-09")]
    lookups = [report(1, "2017-02-08", protocol="v4")]
    inputs = Inputs(
        spark, write_inputs(tmp_path, device_v4=reports, device_geo=lookups)
    )
    pending_per_day = inputs.awaited(
        ["2017-02-08", "2017-02-09", "2017-02-10"]
    ).values()
    v4_inputs = {"v4", "geo_v4"}
    assert [v4_inputs & set(pending) for pending in pending_per_day] == [
        set(),
        {"geo_v4"},
        v4_inputs,
    ]
