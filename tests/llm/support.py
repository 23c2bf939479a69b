"""Helpers for building small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "de": "sch ein ung ach keit ü ber zu pf ö".split(),
    "en": "th ing wh ly ea ou ed sh ow ight".split(),
    "es": "ción ñ os ll ado ez ja rr í ue".split(),
}

# Names that collide with the operators' internal columns, plus some that are tricky to reference.
CLASHING_COLUMNS = (
    "kept keep_id hash digest node component text_key size copies draw pool origin language host "
    "declared spans shard slot words score _salt _row _tie _given0 a.b Rows"
).split()


def prose(seed: object, words: int = 60, language: str = "en") -> str:
    rng = random.Random(f"{seed} {language}")
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(tokens)


def make_incompressible_text(seed: int, num_bytes: int) -> str:
    """Return `num_bytes` random bytes as hex words, so shuffle compression is ineffective."""
    return random.Random(seed).randbytes(num_bytes).hex(" ", 8)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "") or None)
        for row in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(f"given {name}").alias(name) for name in CLASHING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def write_table(df: DataFrame, output_dir: object, name: str = "documents") -> str:
    df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, ties, and duplicate rows and ids."""
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\n", "en", ""),
        (None, prose("no id"), "en", "web"),
        (None, prose("no id either"), None, None),
        (None, None, None, None),
        (4, prose("twice"), "en", "web"),
        (4, prose("twice"), "en", "web"),
        (4, prose("twice"), "en", "books"),
        (4, prose("same id", language="de"), "de", "web"),
        (5, prose("long", 200_000), "en", "books"),
        (6, "a" * 100_000, "en", "web"),
        (7, "1" * 100_000, "en", None),
        (8, "😀 İK    \x00 <|endoftext|>", "en", "Ω"),
        (-9, prose("negative", language="es"), "es", "web"),
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
