from firstlight.learning.segments import cluster_profiles, build_country_profiles


def test_clustering_handles_high_cardinality_country_column(spark):
    reports = spark.range(10_001).selectExpr(
        "'Acme' AS oem",
        "string(id % 12) AS product",
        "string(id) AS country_en",
        "'m' AS mid",
    )
    products = cluster_profiles(build_country_profiles(reports)).collect()
    assert sum(row.installs for row in products) == 10_001
    assert len(products) == 12 and {row.cluster for row in products} == set(range(8))
