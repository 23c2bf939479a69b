import re
from itertools import accumulate
from operator import add

from pyspark.sql import functions as F

from firstlight.llm.spans import find_matches, replace_spans, prefix_scan


def test_prefix_scan_computes_running_totals_across_array_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    df = spark.createDataFrame([(items,) for items in arrays], "items array<int>")
    totals = df.select(prefix_scan(F.col("items"), add)).collect()
    assert [row[0] for row in totals] == [list(accumulate(items)) for items in arrays]


def test_match_offsets_are_in_code_points(spark):
    texts = ["", "none", "1", "😀12é 345\n6", "7 " * 20_000]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    result_rows = df.select(find_matches(F.col("text"), F.lit("[0-9]+"))).collect()
    for text, row in zip(texts, result_rows):
        assert list(map(tuple, row[0])) == [
            (*m.span(), m[0]) for m in re.finditer("[0-9]+", text)
        ]


def test_overlapping_spans_are_merged_into_one_replacement(spark):
    long_text = "é" * 511 + "😀" * 600 + "end"
    cases = [
        ("abcdefgh", [], "abcdefgh"),
        ("abcdefgh", [(0, 2, "X"), (2, 3, "Y"), (7, 8, "Z")], "XYdefgZ"),
        ("abcdefgh", [(1, 5, "X"), (2, 3, "Y"), (4, 6, "Z")], "aXgh"),
        (long_text, [(512, 1111, "-")], "é" * 511 + "😀-end"),
    ]
    span_type = "struct<start: int, end: int, replacement: string>"
    df = spark.createDataFrame(
        cases, f"text string, spans array<{span_type}>, expected string"
    )
    for row in df.withColumn(
        "made", replace_spans(F.col("text"), F.col("spans"))
    ).collect():
        assert row.made == row.expected
