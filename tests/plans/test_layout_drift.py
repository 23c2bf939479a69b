"""Schema drift tests: a day's stored rows depend only on its own schemas, not on other days read with it."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firstlight.model import FEEDS, PROTOCOLS
from firstlight.operators.columns import MissingColumnsError
from firstlight.plans.unify import unify_reports
from firstlight.sources.delivery import DumpSource
from firstlight.sources.folders import DumpFolders
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import dump_table
from tests.support.tables import EdgeCaseFleet, make_arrow_table

DAYS = ["2017-02-07", "2017-02-08"]
TABLES = EdgeCaseFleet(3, 300, DAYS).tables
TABLE_BY_FEED = {
    feed: dump_table(dump) for dump, feeds in FEEDS.items() for feed in feeds
} | {f"geo_{protocol}": "device_geo" for protocol in PROTOCOLS}

parametrize_arrangements = pytest.mark.parametrize(
    "arrangement", ["folders", "partitions", "files"]
)


def source(
    spark, root: Path, arrangement: str, day: str, feed: str, missing_column: str
) -> DumpSource:
    """Build a source with one file per day and feed, dropping `missing_column` for the given day and feed."""
    for pt, (feed_name, table) in (
        (pt, entry) for pt in DAYS for entry in TABLE_BY_FEED.items()
    ):
        rows = [
            row
            for row in TABLES[table]
            if row["pt"] == pt
            and feed_name in (row.get("feed"), f"geo_{row.get('protocol')}")
        ]
        path, columns_to_drop = {
            "folders": (root / pt / feed_name / "rows.parquet", ["pt"]),
            "partitions": (
                root / f"{table}.parquet" / f"pt={pt}" / f"{feed_name}.parquet",
                ["pt"],
            ),
            "files": (root / f"{table}.parquet" / f"{pt} {feed_name}.parquet", []),
        }[arrangement]
        path.parent.mkdir(parents=True, exist_ok=True)
        columns_to_drop += [missing_column] if (pt, feed_name) == (day, feed) else []
        pq.write_table(
            make_arrow_table(table, rows).drop_columns(columns_to_drop), path
        )
    return (DumpFolders if arrangement == "folders" else Inputs)(spark, str(root))


@parametrize_arrangements
def test_missing_required_column_error_includes_column_and_day(
    spark, tmp_path, arrangement
):
    dumps = source(spark, tmp_path, arrangement, DAYS[1], "v4_pad", "imei")
    unify_reports(dumps.delivery(DAYS[:1]))
    with pytest.raises(
        MissingColumnsError, match=f"device_v4 lacks .*: imei on {DAYS[1]}"
    ):
        unify_reports(dumps.delivery(DAYS))
    if isinstance(dumps, Inputs):
        with pytest.raises(MissingColumnsError, match=f"imei on {DAYS[1]}"):
            dumps.reports("imei")
