"""Clustering of hotels and searches, and nearest-neighbour search over hotels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.sql import project
from rankcast.models.kmeans import assign_clusters, fit_centroids
from rankcast.operators.density import NOISE_LABEL, dbscan, flag_density_noise
from rankcast.operators.imputation import fill_zero, zero_fill_exprs
from rankcast.operators.neighbours import nearest_neighbours_excluding_self
from rankcast.operators.profiling import cluster_size_summary
from rankcast.operators.quantiles import aggregate_with_medians
from rankcast.operators.scaling import Scaler
from rankcast.plans.hotels.catalogue import build_hotel_table
from rankcast.plans.hotels.columns import MEASURE_COLUMNS, TRIP_COLUMNS
from rankcast.plans.hotels.exploration import search_profiles
from rankcast.runtime import materialize
from rankcast.sources.outputs import Outputs
from rankcast.sources.tables import read_impressions

MAX_SEGMENTS = 500
DBSCAN_MIN_POINTS = 10
# Measured in standard deviations.
DBSCAN_RADIUS = 0.5
NUM_SIMILAR_HOTELS = 5
# Number of adjacent cells to probe for neighbours, in addition to the hotel's own cell.
NEIGHBOUR_PROBES = 7


def build_standardized_points(
    df: DataFrame, outputs: Outputs | None = None
) -> DataFrame:
    """Return the first column as `id` and the remaining columns as a standardised feature vector, `point`.

    If `outputs` is given, each column's mean and standard deviation are saved as `scaling` for use on new rows.
    """
    df = materialize(df)
    id_column, *feature_columns = df.columns
    scaler = Scaler.standard(df, feature_columns)
    if outputs:
        outputs.report("scaling", scaler.ranges)
    return project(df, {"id": id_column, "point": scaler.point()})


def _build_hotel_points(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Build a standardised feature vector from each hotel's median price, location scores, stars and reviews."""
    medians = aggregate_with_medians(
        read_impressions(spark, data_dir),
        ["prop_id"],
        {},
        dict(zip(MEASURE_COLUMNS, MEASURE_COLUMNS)),
    )
    return build_standardized_points(fill_zero(medians, MEASURE_COLUMNS), outputs)


def _find_density_clusters(
    points: DataFrame, id_column: str, outputs: Outputs
) -> DataFrame:
    clusters = dbscan(points, DBSCAN_RADIUS, DBSCAN_MIN_POINTS).withColumnRenamed(
        "id", id_column
    )
    clusters = outputs.table("clusters", clusters)
    outputs.report(
        "cluster_sizes",
        cluster_size_summary(clusters, "cluster_id", f"cluster_id = {NOISE_LABEL}"),
    )
    return clusters


def hotel_density_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster hotels with DBSCAN on price, location, stars and reviews; outliers get cluster -1."""
    return _find_density_clusters(
        _build_hotel_points(spark, data_dir), "prop_id", Outputs(spark, output_dir)
    )


def segment_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster searches with DBSCAN on nights, rooms, adults and children; outliers get cluster -1."""
    feature_exprs = zero_fill_exprs(f"log_{name}" for name in TRIP_COLUMNS)
    profiles = project(search_profiles(spark, data_dir), "srch_id", feature_exprs)
    return _find_density_clusters(
        build_standardized_points(profiles), "srch_id", Outputs(spark, output_dir)
    )


def hotel_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group hotels into up to 500 k-means clusters on price, location, stars and reviews, and save the centroids."""
    outputs = Outputs(spark, output_dir)
    points = _build_hotel_points(spark, data_dir, outputs)
    centroids = outputs.table("centres", fit_centroids(points, MAX_SEGMENTS))
    assignments = assign_clusters(points, centroids)
    outputs.report("cluster_sizes", cluster_size_summary(assignments, "cluster_id"))
    return project(
        assignments,
        {"prop_id": "id"},
        "cluster_id",
        "centre",
        "distance",
        "cluster_size",
    )


def approx_hotel_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hotel's five approximate nearest neighbours, probing only its own cell and a few adjacent ones."""
    neighbours = nearest_neighbours_excluding_self(
        _build_hotel_points(spark, data_dir),
        NUM_SIMILAR_HOTELS,
        probes=NEIGHBOUR_PROBES,
    )
    return project(
        neighbours,
        {"prop_id": "id", "neighbour_rank": "rank", "neighbour_id": "neighbour"},
        "distance",
    )


def segment_hotels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster hotels into up to 500 segments on all columns of the hotel table, excluding outliers.

    The 10% of hotels outside any dense region are flagged as noise and get no segment. The inliers are
    then standardised again on their own, so that the outliers do not compress their feature range.
    """
    outputs = Outputs(spark, output_dir)
    hotels = build_hotel_table(spark, data_dir, outputs.folder)
    points = materialize(build_standardized_points(hotels))
    if not points.filter(
        "exists(point, value -> value IS NULL OR isnan(value))"
    ).isEmpty():
        raise ValueError("the hotel table has values that cannot be scaled")
    noise_flags = flag_density_noise(points, DBSCAN_MIN_POINTS)
    inlier_ids = project(noise_flags.filter("NOT is_noise"), {"prop_id": "id"})
    inlier_points = build_standardized_points(
        hotels.join(inlier_ids, "prop_id", "semi"), outputs
    )
    assignments = assign_clusters(
        inlier_points,
        outputs.table("centres", fit_centroids(inlier_points, MAX_SEGMENTS)),
    )
    output_columns = {
        "prop_id": "id",
        "is_noise": "is_noise",
        "segment": "cluster_id",
        "segment_size": "cluster_size",
    }
    segments = outputs.table(
        "segments", project(noise_flags.join(assignments, "id", "left"), output_columns)
    )
    outputs.report(
        "segment_sizes", cluster_size_summary(segments, "segment", "is_noise")
    )
    return segments


JOBS = (
    hotel_density_clusters,
    segment_searches,
    hotel_kmeans,
    approx_hotel_neighbours,
    segment_hotels,
)
