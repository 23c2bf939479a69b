"""Audits of the manually maintained dictionaries: entry validity, corrections and coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.formats import is_non_empty
from firstlight.operators.columns import union_all
from firstlight.operators.dictionary import get_latest_entries, look_up
from firstlight.operators.joins import join_many_to_one
from firstlight.session import run_concurrently
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import DICTIONARIES
from firstlight.storage.scratch import new_scratch_path
from firstlight.storage.snapshot_table import publish


def with_line_status(lines: DataFrame) -> DataFrame:
    """Add each line's `status` within its `dictionary`; only a key's last valid line is "used"."""
    key_cols = ["dictionary", "dict_key"]
    latest_entries = (
        lines.dropna()
        .groupBy(*key_cols)
        .agg(
            F.max("line_no").alias("used_line"),
            F.max_by("dict_value", "line_no").alias("used_value"),
        )
    )
    status = (
        F.when(F.isnull("dict_key"), "null_key")
        .when(F.isnull("dict_value"), "null_value")
        .when(F.col("line_no") == F.col("used_line"), "used")
        .when(F.col("dict_value") == F.col("used_value"), "repeat")
        .otherwise("overridden")
    )
    return join_many_to_one(lines, latest_entries, key_cols, "left").select(
        *lines.columns, status.alias("status")
    )


def count_corrections(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the rows `dictionary` corrects per Chinese/English name pair, with the new name."""
    name_counts = names.toDF("name_zh", "old_en").groupBy("name_zh", "old_en").count()
    return (
        look_up(name_counts, get_latest_entries(dictionary), "name_zh", "new_en")
        .where(F.isnotnull("new_en") & ~F.col("new_en").eqNullSafe(F.col("old_en")))
        .select("name_zh", "old_en", "new_en", F.col("count").alias("corrected_rows"))
    )


def find_unlisted_cities(locations: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find domestic city names missing from the dictionary and suggest keys at edit distance 1.

    Two strings at edit distance 1 become equal after deleting at most one character from each.
    Candidates therefore come from an equi-join on these deletion variants, avoiding a cross
    join. No variants are generated for names too long to be within one edit of any key.
    """
    entries = get_latest_entries(dictionary)
    max_key_length = entries.agg(F.max(F.length("dict_key"))).scalar()
    city_variants = F.when(
        F.length("city_zh") <= max_key_length + 1, _deletion_variants("city_zh")
    )
    unlisted = (
        locations.where((F.col("country_type") == "home") & is_non_empty("city_zh"))
        .groupBy("city_zh")
        .agg(F.count("*").alias("affected_rows"))
        .join(entries, F.col("city_zh") == F.col("dict_key"), "left_anti")
        .withColumn("variant", F.explode_outer(city_variants))
    )
    listed = entries.withColumn("variant", F.explode(_deletion_variants("dict_key")))
    candidate = F.when(F.levenshtein("city_zh", "dict_key") == 1, F.col("dict_key"))
    return (
        unlisted.join(listed, "variant", "left")
        .groupBy("city_zh", "affected_rows")
        .agg(
            F.min(candidate).alias("suggestion"),
            F.min_by("dict_value", candidate).alias("suggestion_en"),
            F.count_distinct(candidate).alias("candidates"),
        )
    )


def _deletion_variants(column: str) -> Column:
    """Return an array of the string and all of its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(column) + 1)
    return F.array_distinct(
        F.transform(positions, lambda pos: F.overlay(column, F.lit(""), pos, 1))
    )


def validate_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify dictionary lines, writing used ones to `lookup` and invalid ones to `set_aside`."""
    inputs = Inputs(spark, data_dir)
    inputs.tables(*DICTIONARIES)
    output_dir = output_dir or new_scratch_path(spark, "dictionaries")
    lines = union_all(
        inputs.dictionary(name).select(F.lit(name).alias("dictionary"), "*")
        for name in DICTIONARIES
    )
    classified = with_line_status(lines)

    def write_lines(subdir: str, *statuses: str) -> None:
        publish(
            classified.where(F.col("status").isin(*statuses)), f"{output_dir}/{subdir}"
        )

    run_concurrently(
        spark,
        lambda: write_lines("lookup", "used"),
        lambda: write_lines("set_aside", "null_key", "null_value"),
    )
    return classified


def correct_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections that cleaning makes to English province and city names."""
    inputs = Inputs(spark, data_dir)
    inputs.tables("device_geo", "device_open", "province_names", "city_names")

    def count_level_corrections(level: str) -> DataFrame:
        names = inputs.places(f"{level}_zh", f"{level}_en")
        corrections = count_corrections(names, inputs.dictionary(f"{level}_names"))
        return corrections.select(F.lit(level).alias("level"), "*")

    return count_level_corrections("province").union(count_level_corrections("city"))


def add_city_english_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each geo lookup to every English name that the dictionary lists for its city."""
    inputs = Inputs(spark, data_dir)
    lookups = inputs.table("device_geo").select(
        "pt", "protocol", "id", "city_zh", "ctiy_en"
    )
    enriched = look_up(lookups, inputs.dictionary("city_names"), "city_zh", "city_en")
    return enriched.select(*lookups.columns, "city_en")


def dictionary_gap_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List domestic cities missing from the dictionary, with suggested spelling corrections."""
    inputs = Inputs(spark, data_dir)
    locations = inputs.places("country_type", "city_zh")
    return find_unlisted_cities(locations, inputs.dictionary("city_names"))
