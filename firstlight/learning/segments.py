"""Cluster products into market segments by their distribution of installs across countries."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.model import PRODUCT_KEY
from firstlight.operators.joins import join_salted
from firstlight.operators.ranking import with_row_index, with_total
from firstlight.plans.unify import unify_reports
from firstlight.sources.files import list_input_files
from firstlight.sources.inputs import Inputs
from firstlight.sources.schemas import build_schema
from firstlight.storage.scratch import cut_lineage

log = logging.getLogger(__name__)

_MAX_INIT_ATTEMPTS = 20
_MAX_ITERATIONS = 1000


def build_country_profiles(reports: DataFrame) -> DataFrame:
    """Return each product's total `installs` and the `share` in each country where it is used."""
    installs = reports.select(*PRODUCT_KEY, "country_en", "mid").dropna().distinct()
    counts = cut_lineage(installs.groupBy(*PRODUCT_KEY, "country_en").count())
    return with_total(counts, "count", PRODUCT_KEY, "installs").selectExpr(
        *PRODUCT_KEY, "installs", "country_en", "count / installs AS share"
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return each product's `installs`, k-means `cluster` and `distance` to its centroid."""
    profiles = cut_lineage(profiles)
    vectors = _build_sparse_vectors(profiles)
    distinct_count = vectors.select("features").distinct().count()
    if distinct_count < 2:
        products = profiles.select(*PRODUCT_KEY, "installs").distinct()
        return products.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    vector_schema = build_schema(*PRODUCT_KEY, "features", features=VectorUDT())
    points = vectors.sparkSession.read.schema(vector_schema).parquet(
        *list_input_files(vectors)
    )
    model = _fit_without_empty_clusters(points, min(num_clusters, distinct_count))
    return _with_distances(
        profiles, cut_lineage(model.transform(points).drop("features"))
    )


def _build_sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Materialize a table whose `features` struct matches Spark ML's sparse vector storage layout.

    Misspellings inflate the number of distinct countries, but each product appears in only a few.
    """
    countries = cut_lineage(profiles.select("country_en").distinct())
    country_index = with_row_index(countries, [], ["country_en"], "number")
    entries = F.sort_array(F.collect_list(F.struct("number", "share")))
    features = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(countries.count()).cast("int").alias("size"),
        entries["number"].cast("array<int>").alias("indices"),
        entries["share"].alias("values"),
    )
    indexed_profiles = join_salted(profiles, country_index, ["country_en"])
    return cut_lineage(
        indexed_profiles.groupBy(*PRODUCT_KEY).agg(features.alias("features"))
    )


def _fit_without_empty_clusters(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new initialization if any cluster is empty."""
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=1e-9,
            predictionCol="cluster",
        ).fit(points)
        if model.summary.numIter >= _MAX_ITERATIONS:
            log.warning("k-means was still moving after %d passes", _MAX_ITERATIONS)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"no start of k-means filled all {num_clusters} clusters")


def _with_distances(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each product's Euclidean distance to its centroid; absent countries have share 0."""
    shares = cut_lineage(profiles.join(assignments, list(PRODUCT_KEY)))
    centroids = cut_lineage(
        shares.groupBy("cluster", "country_en")
        .agg(F.sum("share").alias("total"))
        .join(assignments.groupBy("cluster").count(), "cluster")
        .selectExpr("cluster", "country_en", "total / count AS mean")
    )
    # Decimal addition is order-independent, so equal sums cancel exactly.
    sum_squared_means = F.sum((F.col("mean") ** 2).cast("decimal(28, 27)"))
    squared_norms = centroids.groupBy("cluster").agg(
        sum_squared_means.alias("everywhere")
    )
    return (
        join_salted(shares, centroids, ["cluster", "country_en"])
        .groupBy(*PRODUCT_KEY, "installs", "cluster")
        .agg(
            F.expr("sum(pow(share - mean, 2)) AS off"),
            sum_squared_means.alias("where_used"),
        )
        .join(F.broadcast(squared_norms), "cluster")
        .withColumn("distance", F.expr("sqrt(off + (everywhere - where_used))"))
        .select(*PRODUCT_KEY, "installs", "cluster", "distance")
    )


def cluster_product_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into eight segments with similar country distributions."""
    reports = unify_reports(
        Inputs(spark, data_dir).delivery(), (*PRODUCT_KEY, "country_en")
    )
    return cluster_profiles(build_country_profiles(reports))
