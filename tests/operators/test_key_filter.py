import pytest

from firstlight.operators.joins import join_sparse
from firstlight.operators.key_filter import MAX_BYTES_SETTING, prefilter_by_keys
from firstlight.operators.ranking import with_row_index
from tests.support.compare import sorted_tuples


@pytest.mark.parametrize("wanted", [0, 1, 20_000, 200_000])
def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, wanted):
    filtered_df = prefilter_by_keys(
        spark.range(wanted + 10**5), spark.range(wanted), ["id"]
    )
    retained_ids = {row.id for row in filtered_df.collect()}
    assert retained_ids >= set(range(wanted))
    assert len(retained_ids) - wanted < 0.01 * 10**5


def test_prefilter_at_size_limit_has_no_false_negatives(spark, configure):
    configure({MAX_BYTES_SETTING: "100"})
    assert (
        prefilter_by_keys(spark.range(5000), spark.range(5000), ["id"]).count() == 5000
    )


def test_undersized_prefilter_rejects_most_unmatched_keys(spark, configure):
    configure({MAX_BYTES_SETTING: "4096"})
    filtered_df = prefilter_by_keys(spark.range(10_000), spark.range(5000), ["id"])
    retained_ids = {row.id for row in filtered_df.collect()}
    assert retained_ids >= set(range(5000)) and len(retained_ids) < 6000


@pytest.mark.parametrize("keys, scans", [(0, 1), (5000, 2)], ids=["empty", "full"])
def test_empty_or_saturated_prefilter_adds_no_scan(
    spark, configure, capsys, keys, scans
):
    configure({MAX_BYTES_SETTING: "100", "spark.sql.adaptive.enabled": "false"})
    unmatched_df = join_sparse(
        spark.range(7777), spark.range(keys), ["id"], "left_anti"
    )
    unmatched_df.explain()
    plan = capsys.readouterr().out
    # With a saturated filter all rows are joined, and the join scans again to detect hot keys.
    assert plan.count("Range (0, 7777") == scans and "bit_or" not in plan
    assert sorted_tuples(unmatched_df) == sorted_tuples(spark.range(keys, 7777))


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_join_matches_builtin_join(spark, how):
    large_df = spark.range(3000).selectExpr("nullif(id % 500, 7) AS key", "id")
    small_df = spark.range(20).selectExpr("nullif(id, 7) AS key", "-id AS value")
    assert sorted_tuples(
        join_sparse(large_df, small_df, ["key"], how)
    ) == sorted_tuples(large_df.join(small_df, "key", how))


def test_row_index_is_contiguous_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    )
    df = spark.range(900).selectExpr("nullif(id % 3, 0) AS team", "id")
    indexed_df = with_row_index(df, ["team"], ["id"], "place").select("id", "place")
    assert sorted_tuples(indexed_df) == [(row_id, row_id // 3) for row_id in range(900)]
