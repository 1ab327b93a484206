import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from rankcast.operators import cells, neighbours
from rankcast.operators.cells import KDPartitioner, PointBlocks
from rankcast.operators.imputation import knn_impute
from rankcast.operators.neighbours import (
    nearest_neighbours,
    nearest_neighbours_excluding_self,
)
from rankcast.plans.hotels.segments import NEIGHBOUR_PROBES
from tests.helpers import large_data_conf, make_points_df, settings, to_pandas


def nan_euclidean_distances(queries, points):
    squared_diffs = (queries[:, None] - points) ** 2
    return np.sqrt(np.nanmean(squared_diffs, axis=2) * points.shape[1]).round(9)


def make_skewed_points(rng, num_points, num_dims, with_missing):
    """Points on a coarse grid, so that distances tie, with a heap of copies and a few far outliers."""
    points = rng.integers(0, 12, (num_points, num_dims)) / 4
    points[rng.random(num_points) < 0.3] = 1.0
    points[rng.random(num_points) < 0.02] *= 1024
    if with_missing:
        points[:, 1:][rng.random((num_points, num_dims - 1)) < 0.2] = np.nan
    return points


@hypothesis_settings(max_examples=30, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 900),
    st.integers(1, 6),
    st.integers(1, 12),
    st.booleans(),
)
def test_local_knn_matches_brute_force(seed, num_points, num_dims, k, with_missing):
    rng = np.random.default_rng(seed)
    points = make_skewed_points(rng, num_points, num_dims, with_missing)
    queries = make_skewed_points(rng, 60, num_dims, with_missing)
    _, neighbour_indices, distances = PointBlocks(
        points, 9, [0] if with_missing else None
    ).nearest(queries, k, np.full(60, np.inf))
    expected = nan_euclidean_distances(queries, points)
    np.testing.assert_array_equal(
        neighbour_indices.reshape(60, -1),
        expected.argsort(axis=1, kind="stable")[:, :k],
    )
    np.testing.assert_allclose(
        distances.reshape(60, -1), np.sort(expected, axis=1)[:, :k]
    )


@pytest.mark.parametrize("large, gaps", [(False, False), (True, False), (True, True)])
def test_knn_join_matches_brute_force(spark, large, gaps):
    rng = np.random.default_rng(4)
    points = make_skewed_points(rng, 700, 3, gaps)
    queries = make_skewed_points(rng, 400, 3, gaps)
    with settings(spark, large_data_conf(80) if large else {}):
        join_inputs = make_points_df(spark, queries), make_points_df(spark, points)
        result = to_pandas(
            nearest_neighbours(
                *join_inputs, 4, decimals=9, complete_axes=[0] if gaps else None
            )
        )
    expected = nan_euclidean_distances(queries, points).argsort(axis=1, kind="stable")[
        :, :4
    ]
    np.testing.assert_array_equal(
        result.sort_values(["id", "rank"]).neighbour.to_numpy().reshape(-1, 4), expected
    )


def test_approximate_knn_has_high_recall_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    points = np.random.default_rng(5).standard_t(3, (20_000, 5))
    result = to_pandas(
        nearest_neighbours_excluding_self(
            make_points_df(spark, points), 5, probes=NEIGHBOUR_PROBES
        )
    ).sort_values(["id", "rank"])
    exact_kth_distances = np.sort(
        nan_euclidean_distances(points[:300], points), axis=1
    )[:, 5:6]
    assert len(result) == 5 * len(points) and (result.id != result.neighbour).all()
    assert (
        result.distance.to_numpy().reshape(-1, 5)[:300] <= exact_kth_distances + 1e-9
    ).mean() > 0.98
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 7)
    with settings(spark, large_data_conf(3000)):
        repartitioned_result = to_pandas(
            nearest_neighbours_excluding_self(
                make_points_df(spark, points).repartition(3), 5, probes=NEIGHBOUR_PROBES
            )
        )
    np.testing.assert_array_equal(
        repartitioned_result.sort_values(["id", "rank"]), result
    )


def test_probing_has_fixed_replication_factor_in_high_dimensions():
    points = np.random.default_rng(6).normal(size=(8000, 28))
    partitioner = KDPartitioner(points, 16)
    assignments = [
        (cell, row) for cell, rows in partitioner.around(points, 4) for row in rows
    ]
    assert len(dict(partitioner.homes(points))) > 400 and len(set(assignments)) == len(
        assignments
    ) == 5 * len(points)


@pytest.mark.parametrize("large", [False, True])
def test_knn_handles_fewer_than_k_candidates_and_empty_inputs(spark, large):
    points_df = make_points_df(spark, np.array([[0.0], [3.0]]))
    with settings(spark, large_data_conf(10) if large else {}):
        assert sorted(
            map(tuple, nearest_neighbours_excluding_self(points_df, 5).collect())
        ) == [(0, 1, 3.0, 1), (1, 0, 3.0, 1)]
        assert nearest_neighbours(points_df, points_df.where("id < 0"), 2).isEmpty()
        assert nearest_neighbours(points_df.where("id < 0"), points_df, 2).isEmpty()


def test_knn_impute_fills_nulls_from_nearest_non_null_rows(spark):
    records = [
        (1, 0.0, 10.0, None),
        (2, 1.0, 20.0, None),
        (3, 9.0, 90.0, None),
        (4, 0.5, None, None),
    ]
    df = spark.createDataFrame(records, "key int, x double, y double, nobody double")
    imputed_df = knn_impute(df, "key", ["x", "y", "nobody"], ["y", "nobody"], count=2)
    assert sorted(map(tuple, imputed_df.collect())) == [
        *records[:3],
        (4, 0.5, 15.0, None),
    ]


def test_only_points_near_cell_boundaries_are_reranked(spark, monkeypatch):
    points = np.random.default_rng(7).random((3000, 2))
    reranked_dfs = []
    original_best = neighbours._best
    monkeypatch.setattr(
        neighbours,
        "_best",
        lambda matches_df, k: reranked_dfs.append(matches_df)
        or original_best(matches_df, k),
    )
    with settings(spark, large_data_conf(2000)):
        result = to_pandas(
            nearest_neighbours_excluding_self(make_points_df(spark, points), 2)
        ).sort_values(["id", "rank"])
        assert sum(matches_df.count() for matches_df in reranked_dfs) < len(points)
    expected = nan_euclidean_distances(points, points).argsort(axis=1)[:, 1:3]
    np.testing.assert_array_equal(result.neighbour.to_numpy().reshape(-1, 2), expected)


def test_local_knn_peak_memory_is_bounded():
    rng = np.random.default_rng(8)
    blocks = PointBlocks(rng.normal(size=(1000, 28)), 9)
    queries = rng.normal(size=(20_000, 28))
    tracemalloc.start()
    try:
        query_indices, *_ = blocks.nearest(queries, 10, np.full(len(queries), np.inf))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(query_indices) == 200_000 and peak_bytes < 80e6


def test_exact_distances_are_not_computed_for_pruned_candidates(monkeypatch):
    rng = np.random.default_rng(9)
    pair_counts = []
    original_distances = cells.distances
    points = rng.random((8000, 16))
    queries = rng.random((300, 16))
    queries[:, 12:] = np.nan
    monkeypatch.setattr(
        cells,
        "distances",
        lambda a, b: pair_counts.append(len(a)) or original_distances(a, b),
    )
    query_indices, *_ = PointBlocks(points, 12, range(12)).nearest(
        queries, 5, np.full(300, np.inf)
    )
    assert sum(pair_counts) == len(query_indices) == 1500


def test_grouping_adjacent_cells_reduces_shuffled_rows_without_changing_results(
    spark, monkeypatch
):
    points_df = make_points_df(spark, np.random.default_rng(10).normal(size=(1500, 8)))
    reranked_dfs = []
    original_best = neighbours._best
    monkeypatch.setattr(neighbours, "PROBED_CELL_ROWS", 32)
    monkeypatch.setattr(
        neighbours,
        "_best",
        lambda matches_df, k: reranked_dfs.append(matches_df)
        or original_best(matches_df, k),
    )
    result = sorted(nearest_neighbours_excluding_self(points_df, 3, probes=7).collect())
    assert reranked_dfs[0].count() < 3 * 4 * 1500
    monkeypatch.setattr(neighbours, "_CELLS_PER_DISTRICT", 1)
    assert (
        sorted(nearest_neighbours_excluding_self(points_df, 3, probes=7).collect())
        == result
    )
    assert reranked_dfs[1].count() == (8 * 4 - 1) * 1500


def test_queries_spanning_most_cells_are_not_replicated(spark, monkeypatch):
    rng = np.random.default_rng(11)
    points, queries = (
        rng.integers(0, 3, (num_points, 16)).astype(float) for num_points in (700, 100)
    )
    queries[:, 12:] = np.nan
    monkeypatch.setattr(
        neighbours, "packed_visits", lambda *_: pytest.fail("the queries were copied")
    )
    with settings(spark, large_data_conf(40)):
        join_inputs = make_points_df(spark, queries), make_points_df(
            spark, points
        ).selectExpr("struct(id, -id) AS id", "point")
        neighbours_df = nearest_neighbours(
            *join_inputs, 4, decimals=9, complete_axes=range(12)
        )
        result = to_pandas(
            neighbours_df.selectExpr("id", "rank", "neighbour.id AS neighbour")
        )
    expected = nan_euclidean_distances(queries, points).argsort(axis=1, kind="stable")[
        :, :4
    ]
    np.testing.assert_array_equal(
        result.sort_values(["id", "rank"]).neighbour.to_numpy().reshape(-1, 4), expected
    )
