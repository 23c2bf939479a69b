"""Product activation reports by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.model import PRODUCT_KEY, PROJECT_KEY
from firstlight.operators.joins import join_groups
from firstlight.operators.ranking import top_n_per_group, with_share
from firstlight.plans.new_devices import activations
from firstlight.sources.inputs import Inputs
from firstlight.storage.scratch import cut_lineage


def get_top_products(activations_df: DataFrame, n: int = 5) -> DataFrame:
    """Return each country's top `n` products by activations, with their share of its total."""
    geolocated = activations_df.select("country_en", *PRODUCT_KEY).dropna()
    counts = cut_lineage(
        geolocated.groupBy(*geolocated.columns).agg(F.count("*").alias("activations"))
    )
    shares = with_share(counts, "activations", ["country_en"])
    top_products = top_n_per_group(
        shares, ["country_en"], [F.desc("activations"), *PRODUCT_KEY], n, "product_rank"
    )
    return top_products.select(
        "country_en", "product_rank", *PRODUCT_KEY, "activations", "share"
    )


def compute_market_spread(activations_df: DataFrame) -> DataFrame:
    """Return each project's top two countries and its activations outside the main country."""
    geolocated = activations_df.dropna(subset="country_en")
    counts = cut_lineage(geolocated.groupBy(*PROJECT_KEY, "country_en").count())
    totals = counts.groupBy(*PROJECT_KEY).agg(
        F.sum("count").alias("activations"),
        F.count("*").alias("countries"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    top_countries = (
        top_n_per_group(
            counts, PROJECT_KEY, [F.desc("count"), "country_en"], 2, "place"
        )
        .groupBy(*PROJECT_KEY)
        .pivot("place", [1, 2])
        .agg(F.max("country_en"))
        .toDF(*PROJECT_KEY, "main_country", "second_country")
    )
    return join_groups(totals, top_countries, PROJECT_KEY).select(
        *PROJECT_KEY,
        "activations",
        "countries",
        "main_country",
        "second_country",
        "outside",
        (F.col("outside") / F.col("activations")).alias("outside_share"),
    )


def best_selling_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five products by activations in each country."""
    return get_top_products(activations(Inputs(spark, data_dir), "country_en"))


def out_of_market_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each project's share of activations outside its main country, a sign of resale."""
    return compute_market_spread(activations(Inputs(spark, data_dir), "country_en"))
