from itertools import product

from pyspark.sql import functions as F

from firstlight.operators.folding import pack_text_columns, unpack_text_columns
from firstlight.operators.joins import join_first_by_day
from tests.support.compare import sorted_tuples


def test_pack_and_unpack_round_trip_arbitrary_strings(spark):
    # Synthetic edge cases, including the markers used for packing and invalid UTF-8 bytes.
    hex_values = [None, "", "61", "1F", "1E", "611F1E62", "FFFE", "E4B8AD", "0A"]
    hex_df = spark.createDataFrame(
        list(product(hex_values, hex_values)), "a string, b string"
    )
    text_df = hex_df.selectExpr("string(unhex(a)) AS a", "string(unhex(b)) AS b")
    unpacked_df = unpack_text_columns(
        pack_text_columns(text_df, "ab").repartition(2), "ab"
    )
    assert sorted_tuples(unpacked_df.selectExpr("hex(a)", "hex(b)")) == sorted_tuples(
        hex_df
    )


def test_join_first_by_day_partitions_by_day_and_avoids_skew(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "64"})
    monkeypatch.setattr("firstlight.operators.day_layout._ROWS_PER_TASK", 500)
    left_df = spark.range(12_000, numPartitions=16).selectExpr(
        "id",
        "string(id % 2) AS pt",
        "if(id % 3 = 0, 'hot', string(nullif(id, 1))) AS key",
    )
    right_df = left_df.where("id <> 2").withColumn("place", F.col("id").cast("string"))
    joined_df = join_first_by_day(left_df, right_df, ["key", "pt"], ["id"])
    actual = joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    expected = [
        (i, str(i if i % 3 else i % 6)) for i in range(12_000) if i not in (1, 2)
    ]
    assert sorted(zip(actual["id"], actual["place"])) == expected
    assert actual.groupby("task")["pt"].nunique().max() == 1
    assert actual["task"].value_counts(normalize=True).max() < 0.1
