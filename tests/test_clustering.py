import numpy as np
import pytest

from rankcast.models.kmeans import assign_clusters, fit_centroids
from rankcast.operators.components import connected_components
from rankcast.operators.density import dbscan
from rankcast.plans.hotels import segments
from rankcast.plans.hotels.columns import MEASURE_COLUMNS, TRIP_COLUMNS
from tests.helpers import (
    large_data_conf,
    pairwise_distances,
    make_points_df,
    read_table,
    settings,
    standardize,
    to_pandas,
)

# Keep edges split across partitions and Arrow batches so no single task can compute the components alone.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
}


def assert_density_clusters(actual, ids, points, radius=0.5, min_points=10):
    is_neighbour = pairwise_distances(points, points).round(12) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_points
    unassigned = np.iinfo(np.int64).max
    labels = np.where(is_core, ids, unassigned)
    while (
        (min_labels := np.where(is_neighbour & is_core, labels, unassigned).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    actual = actual.sort_values(actual.columns[0])
    assert actual.iloc[:, 0].tolist() == list(ids)
    assert actual.is_core.tolist() == is_core.tolist()
    assert (
        actual.cluster_id.tolist()
        == np.where(labels == unassigned, -1, labels).tolist()
    )
    assert (
        actual.cluster_size == actual.groupby("cluster_id").cluster_id.transform("size")
    ).all()


@pytest.fixture(scope="module")
def hotels(small):
    medians = (
        read_table(small, "train_impressions")
        .groupby("prop_id")[list(MEASURE_COLUMNS)]
        .median()
        .fillna(0)
    )
    return medians.index.to_numpy(), standardize(medians)


def test_components_merge_long_chains_across_partitions(spark):
    chains = np.random.default_rng(6).permutation(240).reshape(2, -1).tolist()
    edges = spark.createDataFrame(
        [pair for chain in chains for pair in zip(chain, chain[1:])],
        "a bigint, b bigint",
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = dict(connected_components(edges, "a", "b").collect())
    assert actual == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


def test_components_handle_hub_self_loops_and_duplicate_edges_with_small_buffer(
    spark, monkeypatch
):
    pairs = np.random.default_rng(8).integers(-100, 100, (150, 2))
    pairs[:50, 0], pairs[50:55, 0] = 99, pairs[50:55, 1]
    components = {node: {node} for node in pairs.ravel().tolist()}
    for a, b in pairs.tolist():
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    edges = spark.createDataFrame(
        [*pairs.tolist(), *pairs[::3, ::-1].tolist()], "a bigint, b bigint"
    )
    monkeypatch.setattr("rankcast.operators.components._EDGES_AT_ONCE", 8)
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = sorted(map(tuple, connected_components(edges, "a", "b").collect()))
    assert actual == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize("large", [False, True])
def test_dbscan_clusters_ring_across_grid_cells(spark, large):
    rng = np.random.default_rng(7)
    angles = rng.uniform(0, 2 * np.pi, 600)
    ring = 4 * np.column_stack([np.cos(angles), np.sin(angles)]) + rng.normal(
        0, 0.1, (600, 2)
    )
    points = rng.permutation(
        np.vstack([ring, np.zeros((400, 2)), [[0.5, 0]], rng.uniform(-6, 6, (200, 2))])
    )
    with settings(spark, large_data_conf(100) if large else {}):
        actual = to_pandas(dbscan(make_points_df(spark, points), 0.5))
    assert_density_clusters(actual, np.arange(len(points)), points)


def test_sparse_points_are_all_noise(spark):
    points = np.arange(6.0).reshape(-1, 1)
    assert_density_clusters(
        to_pandas(dbscan(make_points_df(spark, points), 0.5)), np.arange(6), points
    )


def test_hotel_density_clusters(spark, small, hotels):
    assert_density_clusters(
        to_pandas(segments.hotel_density_clusters(spark, small)), *hotels
    )


def test_search_segments(spark, small, outputs):
    trips = read_table(small, "train_impressions").groupby("srch_id")[
        list(TRIP_COLUMNS)
    ].max() + [0, 0, 0, 1]
    actual = to_pandas(segments.segment_searches(spark, small, outputs.folder))
    assert_density_clusters(
        actual, trips.index.to_numpy(), standardize(np.log(trips.clip(lower=1)))
    )
    assert (
        outputs.read_report("cluster_sizes")["noise"] == (actual.cluster_id == -1).sum()
    )


def test_approx_hotel_neighbours_match_brute_force(spark, small, hotels):
    ids, points = hotels
    actual = to_pandas(segments.approx_hotel_neighbours(spark, small)).sort_values(
        ["prop_id", "neighbour_rank"]
    )
    expected = pairwise_distances(points, points) + np.diag(np.full(len(ids), np.inf))
    np.testing.assert_allclose(
        actual.distance.to_numpy().reshape(-1, 5),
        np.sort(expected, axis=1)[:, :5],
        atol=1e-9,
    )
    pair_indices = ids.searchsorted(actual.prop_id), ids.searchsorted(
        actual.neighbour_id
    )
    np.testing.assert_allclose(actual.distance, expected[pair_indices])


def test_hotel_kmeans_assigns_nearest_centroid_with_low_inertia(spark, small, hotels):
    _, points = hotels
    actual = to_pandas(segments.hotel_kmeans(spark, small)).sort_values("prop_id")
    centroids = np.stack(actual.centre)
    assert 250 <= actual.cluster_id.nunique() <= 500
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(points - centroids, axis=1), atol=1e-9
    )
    np.testing.assert_allclose(
        actual.distance, pairwise_distances(points, centroids).min(axis=1), atol=1e-9
    )
    cluster_means = np.array(
        [
            points[actual.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in actual.cluster_id
        ]
    )
    assert (actual.distance**2).sum() <= min(
        1.01 * ((points - cluster_means) ** 2).sum(), (points**2).sum() / 20
    )


def test_identical_points_form_one_cluster(spark):
    points = make_points_df(spark, np.ones((4, 2)))
    actual = to_pandas(assign_clusters(points, fit_centroids(points, 500)))
    assert (
        actual[["cluster_id", "distance", "cluster_size"]].to_numpy().tolist()
        == [[0, 0, 4]] * 4
    )
