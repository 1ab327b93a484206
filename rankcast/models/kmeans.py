"""K-means clustering with the model represented as a DataFrame of centroids."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from rankcast.functions.hashing import DEFAULT_SEED
from rankcast.functions.sql import aggregate, project, create_small_df
from rankcast.models.vectors import with_features
from rankcast.operators.neighbours import nearest_neighbours
from rankcast.operators.skew import join_lookup
from rankcast.runtime import cached, materialize, choose_num_partitions

_POINTS_PER_TASK = 1000


def fit_centroids(
    points: DataFrame, max_clusters: int, max_iter: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit up to `max_clusters` centroids to (`id`, `point`) rows, returning a zero-based `id` and `point` for each.

    If there are at most `max_clusters` distinct points, each becomes its own centroid. Otherwise k-means
    runs until convergence or for `max_iter` iterations.
    """
    spark = points.sparkSession
    distinct_points = (
        project(points, "point")
        .distinct()
        .orderBy("point")
        .limit(max_clusters + 1)
        .collect()
    )
    centroids = [row["point"] for row in distinct_points]
    if len(centroids) > max_clusters:
        num_partitions = choose_num_partitions(spark, points.count(), _POINTS_PER_TASK)
        partitioned = points.repartition(num_partitions, "id").sortWithinPartitions(
            "id"
        )
        with cached(
            project(with_features(partitioned, "point"), "features")
        ) as features:
            model = KMeans(k=max_clusters, maxIter=max_iter, seed=seed).fit(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return create_small_df(spark, enumerate(centroids), "id int, point array<double>")


def assign_clusters(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each point to its nearest centroid, returning `id`, `centre`, `distance`, `cluster_id` and `cluster_size`."""
    neighbours = nearest_neighbours(points, centroids, 1)
    assignments = materialize(
        project(neighbours, "id", {"cluster_id": "neighbour"}, "distance")
    )
    with_sizes = join_lookup(
        assignments,
        aggregate(assignments, ["cluster_id"], {"cluster_size": "count(*)"}),
        ["cluster_id"],
    )
    return join_lookup(
        with_sizes,
        project(centroids, {"cluster_id": "id", "centre": "point"}),
        ["cluster_id"],
    )
