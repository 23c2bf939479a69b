"""Test the query plan properties needed to scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.learning.classifiers import (
    classify_by_categorical_features,
    encode_categorical_features,
)
from firstlight.model import ADDRESS_KEY, DEVICE_KEY, PROJECT_KEY, REPORT
from firstlight.operators.first_seen import get_first_seen_rows
from firstlight.operators.graph import shortest_path_lengths, find_nearest_sources
from firstlight.operators.joins import join_many_to_one, join_salted
from firstlight.operators.ranking import top_n_per_group
from firstlight.operators.sequences import id_range_bucket, with_previous_value
from firstlight.plans.clean import Dictionaries, clean_reports
from firstlight.plans.new_devices import activations
from firstlight.plans.runs import new_device_detail
from firstlight.plans.unify import attach_locations, unify_reports
from firstlight.reports.miscounts import classify_new_installs
from firstlight.sketches.installs import (
    build_country_sketches,
    estimate_country_overlaps,
)
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage
from firstlight.streaming.activations import NewDeviceAnnouncements
from firstlight.streaming.detail import LocatedReports
from firstlight.streaming.devices import CloneAlerts
from tests.support.compare import sorted_tuples

ROWS = 120_000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return rows where a third share one key, lowering Spark's size thresholds to expose skew."""
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(ROWS, numPartitions=16).withColumns(
        {"mid": key, "pt": F.lit("2017-02-07")}
    )


def get_max_task_row_share(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


def test_location_join_spreads_hot_key_across_tasks(skewed):
    reports_df = skewed.withColumns(
        {"imei": F.col("mid"), "ip": F.col("mid"), "protocol": F.lit("v4")}
    )
    located_df = attach_locations(
        reports_df, reports_df.withColumn("city_zh", F.col("id").cast("string"))
    )
    assert located_df.count() == ROWS
    assert get_max_task_row_share(located_df) < 0.1


def test_aqe_splits_skewed_join_with_aggregate(skewed):
    assert (
        get_max_task_row_share(
            join_many_to_one(skewed, skewed.groupBy("mid").count(), ["mid"])
        )
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_spreads_duplicates_and_matches_unsalted_join(
    skewed, configure, how
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    left_df = skewed.select(F.when(F.col("id") % 4 > 0, F.col("mid")).alias("mid"))
    right_df = skewed.where("id % 5 > 0").groupBy("mid").count()
    joined_df = join_salted(left_df, right_df, ["mid"], how)
    assert get_max_task_row_share(joined_df) < 0.2
    assert sorted_tuples(joined_df) == sorted_tuples(left_df.join(right_df, "mid", how))


def test_shortest_paths_spread_hub_join_across_tasks(skewed, monkeypatch):
    in_edges_df = skewed.where("id % 300 = 1").selectExpr(
        "pt", "id AS start", "0L AS end"
    )
    join_results = []

    def record_join(*args) -> DataFrame:
        join_results.append(join_salted(*args))
        return join_results[-1]

    monkeypatch.setattr("firstlight.operators.graph.join_salted", record_join)
    paths_df = shortest_path_lengths(
        in_edges_df.union(in_edges_df.selectExpr("pt", "end", "-start")), ["pt"]
    )
    assert sorted_tuples(paths_df.groupBy("hops").count()) == [(1, 800), (2, 400 * 400)]
    assert get_max_task_row_share(join_results[0]) <= 0.25


def test_with_previous_value_spreads_hot_key_across_tasks(skewed):
    assert (
        get_max_task_row_share(
            with_previous_value(
                skewed, "id", ["mid"], ["id"], id_range_bucket(["id"], 10)
            )
        )
        < 0.1
    )


def test_first_seen_rows_are_partially_aggregated_before_single_shuffle(
    skewed, plan_of
):
    first_seen_df = get_first_seen_rows(
        skewed, skewed.where("id % 3 = 1"), ["mid"], ["pt", "id"]
    )
    _, before_shuffle = plan_of(first_seen_df, "simple").split("Exchange")
    assert "partial_min_by" in before_shuffle
    assert first_seen_df.count() == ROWS // 3 + 1


def test_top_n_applies_limit_before_shuffle(skewed, plan_of):
    top_df = top_n_per_group(skewed, ["mid"], ["id"], 5, "position")
    _, before_shuffle = plan_of(top_df, "simple").split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_new_device_detail_has_no_python_udfs_or_forced_broadcasts(
    spark, sample_dir, configure, plan_of
):
    assert (
        plan_of(new_device_detail(spark, sample_dir), "simple").count(
            "BroadcastHashJoin"
        )
        >= 4
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(new_device_detail(spark, sample_dir))
    assert not re.search("Python|Broadcast|Cartesian", plan)


def test_activations_prune_unused_columns(spark, sample_dir, plan_of):
    schemas = re.findall(
        "ReadSchema: (.*)", plan_of(activations(Inputs(spark, sample_dir)))
    )
    scanned_columns = set(re.findall(r"(\w+):", " ".join(schemas)))
    assert scanned_columns == {
        *REPORT,
        *DEVICE_KEY,
        "imei",
        "imei2",
        "co4",
        "ip",
        "protocol",
    }


def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, configure, plan_of
):
    broadcast_dictionaries_only_conf = {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    configure(
        {"spark.sql.adaptive.enabled": "false", **broadcast_dictionaries_only_conf}
    )
    inputs = Inputs(spark, sample_dir)
    code = plan_of(
        clean_reports(unify_reports(inputs.delivery()), Dictionaries.read(inputs)),
        "codegen",
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def make_device_reports(
    spark, start: int, end: int, day: str = "2017-02-07"
) -> DataFrame:
    """Create one report per id in [start, end), each with 16 bytes that shuffles can't compress."""
    identifiers = dict.fromkeys(
        (*ADDRESS_KEY, "imei2"), F.md5(F.col("id").cast("string"))
    )
    constants = {
        "pt": F.lit(day),
        **dict.fromkeys((*PROJECT_KEY, "feed"), F.lit("v4_main")),
    }
    return spark.range(start, end, numPartitions=2).withColumns(identifiers | constants)


def test_small_batch_does_not_shuffle_history(spark, shuffled_bytes):
    history_df = make_device_reports(spark, 0, ROWS)
    batch_df = make_device_reports(spark, ROWS - 100, ROWS + 100)
    announcement_job = NewDeviceAnnouncements(spark)
    location_job = LocatedReports(spark)
    alert_job = CloneAlerts(spark)

    def with_lookups(reports_df: DataFrame) -> DataFrame:
        return reports_df.unionByName(reports_df.drop("feed"), allowMissingColumns=True)

    location_job.match_batch(with_lookups(history_df), 0)
    alert_job.check_batch(history_df, 0)
    for process_batch in (
        lambda: announcement_job.announce_batch(
            history_df.select(*DEVICE_KEY), batch_df, 0
        ),
        lambda: location_job.match_batch(with_lookups(batch_df), 1),
        lambda: alert_job.check_batch(batch_df, 1),
    ):
        assert shuffled_bytes(process_batch) < ROWS * 16 / 10
    assert (announcement_job.read().count(), location_job.read().count()) == (
        100,
        ROWS + 100,
    )


def test_graph_search_shuffles_only_traversed_edges(spark, shuffled_bytes):
    edges_df = cut_lineage(
        make_device_reports(spark, 0, ROWS).selectExpr(
            "mid AS node", "id div 2 AS token"
        )
    )
    source_df = make_device_reports(spark, 0, 1).selectExpr("mid AS node")
    assert (
        shuffled_bytes(lambda: find_nearest_sources(edges_df, source_df))
        < ROWS * 16 / 10
    )


def test_sketches_are_shuffled_per_block_not_per_pair(spark, shuffled_bytes):
    reports_df = make_device_reports(spark, 0, ROWS).withColumn(
        "country_en", (F.col("id") % 100).cast("string")
    )
    pairs_df = estimate_country_overlaps(
        cut_lineage(build_country_sketches(reports_df)), block_countries=40
    )
    assert shuffled_bytes(pairs_df.collect) < 5 * ROWS * 8
    assert (
        pairs_df.where("country_a < country_b").distinct().count()
        == pairs_df.count()
        == 100 * 99 / 2
    )


def test_factory_default_imei_is_aggregated_before_join(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reports_df = make_device_reports(spark, 0, 3000).withColumn(
        "imei2", F.lit("1" * 15)
    )
    history_df = reports_df.withColumn("pt", F.lit("2017-01-01")).where("id = 0")
    causes_df = classify_new_installs(reports_df, history_df, history_df)
    count_before_join_pattern = (
        r"(?s)Join.*keys=\[pt#[^\]]*imei2#\d+\], functions=\[partial_count"
    )
    assert re.search(count_before_join_pattern, plan_of(causes_df, "simple"))
    assert sorted_tuples(causes_df) == [("2017-02-07", "reset_or_clone", 2999)]


def test_classifier_handles_high_cardinality_labels(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    features_df = make_device_reports(spark, 0, 20_000).select(
        "mid", encode_categorical_features({"serial": F.col("id")})
    )
    train_df = features_df.withColumn("label", F.col("mid"))
    predictions_df = classify_by_categorical_features(
        train_df, features_df, [["serial"]], "guess"
    )
    assert predictions_df.where("guess = mid").count() == 20_000
