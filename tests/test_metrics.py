import itertools

import numpy as np
import pytest

from rankcast.functions.sql import aggregate_row, project
from rankcast.operators.metrics import top_k_metrics, ndcg, regression_metrics
from tests.helpers import large_data_conf, settings, to_pandas


@pytest.mark.parametrize(
    "labels, depth, expected",
    [
        ([5, 1, 0, 0, 1, 5], 6, 0.83629101594232),
        ([5, 1, 0, 0, 1, 5], 5, 0.6218313099396404),
        ([5, 1, 0, 0, 1, 5], 1, 1.0),
        ([0, 2, 1, 0, 0], 5, 0.6590018048024133),
        ([0, 1], 5, 1 / np.log2(3)),
        ([0, 0, 0], 5, 0.0),
    ],
)
def test_ndcg_matches_known_values(spark, labels, depth, expected):
    df = spark.range(1).selectExpr(
        "id", f"posexplode(array{tuple(labels)}) AS (place, label)"
    )
    assert tuple(ndcg(df, ["id"], ["place"], "label", [depth]).first()) == (
        0,
        len(labels),
        pytest.approx(expected),
    )


def test_top_k_metrics(spark):
    counts_df = spark.createDataFrame(
        [(1, 4, 2), (0, 0, 3)], "overlap int, listed int, relevant int"
    )
    result = project(
        counts_df, top_k_metrics("overlap", "listed", "relevant", 10)
    ).collect()
    assert list(map(tuple, result)) == [(1, 0.25, 0.5), (0, 0.0, 0.0)]


def test_regression_metrics(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (5.0, 2.0, 5.0)], "actual double, guess double, flat double"
    )
    metrics = aggregate_row(df, regression_metrics("actual", "guess"))
    assert metrics == {"mse": 5, "rmse": 5**0.5, "mae": 2, "r2": -0.25}
    assert aggregate_row(df, regression_metrics("flat", "guess"))["r2"] is None
