import pytest
from py4j.protocol import Py4JJavaError

from firstlight.sources.delivery import MissingDumpError
from firstlight.sources.files import resolve_provider
from firstlight.sources.folders import DumpFolders, build_feed_inventory
from tests.support.compare import sorted_tuples
from tests.support.tables import make_df

DAYS = ["2017-02-07", "2017-02-08"]

# Synthetic values that lossy serialization would corrupt.
IMEIS = [None, "", "a\r\nb", "青𠀀"]


def write_dump_folders(spark, root, file_format="parquet") -> DumpFolders:
    """Write the main feed for both days and a legacy feed without `battery` for the first day."""
    df = make_df(
        spark,
        "imei string, CO4 string, battery int",
        [(imei, "x", 9) for imei in IMEIS],
    )
    df_by_folder = {f"{day}/v4_main": df for day in DAYS} | {
        f"{DAYS[0]}/old": df.drop("battery")
    }
    for folder, feed_df in df_by_folder.items():
        feed_df.write.save(f"{root}/{folder}", resolve_provider(file_format))
    return DumpFolders(spark, str(root), file_format, folder_names={"v4_old": "old"})


@pytest.mark.parametrize("file_format", ["parquet", "avro", "orc"])
def test_available_feeds_are_unioned_on_common_columns(spark, tmp_path, file_format):
    source = write_dump_folders(spark, tmp_path, file_format)
    first_day_df, second_day_df = (source.dump("v4", [day]) for day in DAYS)
    assert first_day_df.columns == ["imei", "co4", "feed", "pt"]
    assert second_day_df.columns == ["imei", "co4", "battery", "feed", "pt"]
    assert sorted_tuples(first_day_df) == [
        (imei, "x", feed, DAYS[0]) for imei in IMEIS for feed in ("v4_main", "v4_old")
    ]


def test_inventory_includes_missing_feeds(spark, tmp_path):
    inventory = {
        row[:2]: row[2:]
        for row in sorted_tuples(
            build_feed_inventory(write_dump_folders(spark, tmp_path), DAYS)
        )
    }
    assert len(inventory) == 8
    assert inventory[DAYS[0], "v4_old"] == (True, 4, 1, 1, False)
    assert inventory[DAYS[1], "v4_old"] == (False, 0, 0, 0, True)


def test_day_without_folders_raises_missing_dump_error(spark, tmp_path):
    source = write_dump_folders(spark, tmp_path)
    with pytest.raises(MissingDumpError, match="for 2017-02-09"):
        source.dump("v4", [*DAYS, "2017-02-09"])
    with pytest.raises(MissingDumpError, match="geo_v3"):
        source.lookups(DAYS)


def test_unreadable_folder_is_not_skipped(spark, tmp_path):
    source = write_dump_folders(spark, tmp_path)
    corrupt_dir = tmp_path / DAYS[0] / "v4_pad"
    corrupt_dir.mkdir()
    (corrupt_dir / "part-0.parquet").write_text(
        "made up for the test: this is no Parquet file"
    )
    with pytest.raises(Py4JJavaError, match="part-0.parquet"):
        source.dump("v4", DAYS).count()
