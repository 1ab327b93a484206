import numpy as np
import pytest

from rankcast.models import trees


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(3000).selectExpr(
        "array(double(id % 50), double(id % 7), double(id % 11)) AS inputs",
        "int(pmod(hash(id), 50) < id % 50) + int(id % 7 = 0) AS label",
        "xxhash64(id) AS draw",
    )


def assert_same_trees(actual, expected):
    np.testing.assert_equal(
        list(map(vars, actual.trees)), list(map(vars, expected.trees))
    )


def test_fit_bin_edges_evaluates_features_only_for_sampled_rows(spark, monkeypatch):
    monkeypatch.setattr(trees, "_EDGE_SAMPLE_ROWS", 10)
    features_expr = (
        "array(IF(id < 10, double(id), raise_error('not in the sample'))) AS inputs"
    )
    bin_edges = trees.fit_bin_edges(
        spark.range(400, numPartitions=4).selectExpr(features_expr, "id AS draw")
    )
    np.testing.assert_array_equal(bin_edges[np.isfinite(bin_edges)], np.arange(9) + 0.5)
