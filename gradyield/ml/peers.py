"""Cluster institutions into peer groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTER_FEATURES = ("avg_net_price", "earnings_10yrs", "median_debt", "completion_rate")


def cluster_institutions(
    institutions: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Run k-means on standardized features, excluding institutions with any missing feature.

    ``distance`` is the Euclidean distance to the centroid of the cluster's final members, in
    standard deviations.
    """
    complete_df = institutions.select("institution_id", *CLUSTER_FEATURES).dropna()
    feature_stats = complete_df.selectExpr(
        *(
            f"struct(avg({c}), IF(min({c}) < max({c}), stddev_pop({c}), 0))"
            for c in CLUSTER_FEATURES
        )
    ).first()
    # MLlib requires at least two distinct points.
    if not any(stddev for _, stddev in feature_stats):
        return complete_df.selectExpr(
            "institution_id", "0 AS cluster_id", "0D AS distance"
        )

    standardized_df = complete_df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(CLUSTER_FEATURES, feature_stats)
        }
    )
    features_df = VectorAssembler(
        inputCols=list(CLUSTER_FEATURES), outputCol="features"
    ).transform(standardized_df)
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.02, predictionCol="cluster_id"
    )
    clustered_df = kmeans.fit(features_df).transform(features_df)
    # One row per cluster, so this is small enough to broadcast.
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        *(F.avg(c).alias(f"mean_{c}") for c in CLUSTER_FEATURES)
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in CLUSTER_FEATURES
    )
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").selectExpr(
        "institution_id", "cluster_id", f"sqrt({squared_distance_sql}) AS distance"
    )
