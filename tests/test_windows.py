import numpy as np
import pandas as pd
import pytest

from rankcast.functions.sql import with_expressions
from rankcast.operators import skew
from rankcast.operators.skew import join_lookup
from rankcast.operators.windows import (
    DenseRank,
    RowNumber,
    PrecedingSum,
    GroupAggregate,
    build_dense_index,
    with_window_columns,
    top_n_per_group,
)
from tests.helpers import large_data_conf, assert_same_rows, settings, to_pandas

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}
WINDOW_FUNCTIONS = {
    "mean": GroupAggregate("avg(value)"),
    "place": RowNumber(["value DESC", "weight"]),
    "level": DenseRank(["value DESC"]),
    "before": PrecedingSum("weight", ["value"]),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with two hot keys (1 and null) and many duplicate rows."""
    rng = np.random.default_rng(1)
    keys = [1] * 300 + [None] * 200 + rng.integers(2, 60, 400).tolist()
    values = [
        None if value > 25 else float(value) for value in rng.integers(0, 30, len(keys))
    ]
    records = (
        list(zip(keys, values, rng.integers(1, 4, len(keys)).tolist()))
        + [(1, 5.0, 2)] * 200
    )
    return spark.createDataFrame(records, "key int, value double, weight int").cache()


@pytest.mark.parametrize("listed_keys", [10_000, 1])
def test_skew_aware_window_matches_native_window(spark, rows, monkeypatch, listed_keys):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
    expected = with_expressions(
        rows,
        {
            name: function.windowed(["key"])
            for name, function in WINDOW_FUNCTIONS.items()
        },
    ).toArrow()
    with settings(spark, {**MANY_PARTITIONS_CONF, "spark.rankcast.maxGroupRows": "50"}):
        assert_same_rows(
            with_window_columns(rows, ["key"], WINDOW_FUNCTIONS).toArrow(), expected
        )


def test_tied_rows_get_same_dense_rank_and_preceding_sum(spark):
    df = spark.createDataFrame(
        [(0, 30, 1), (0, 30, 2), (0, 10, 4), (0, 5, 8)],
        "key int, value int, weight int",
    )
    window_functions = {
        "level": DenseRank(["value DESC"]),
        "before": PrecedingSum("weight", ["value DESC"]),
    }
    result = to_pandas(with_window_columns(df, ["key"], window_functions)).sort_values(
        "weight"
    )
    assert result.level.tolist() == [1, 1, 2, 3]
    assert result.before.tolist() == [0, 0, 3, 7]


def test_dense_index_preserves_order_of_large_ids(spark):
    ids_df = spark.range(500).selectExpr("(id % 250) * 40000000000 - 3 AS key")
    with settings(spark, MANY_PARTITIONS_CONF):
        result = to_pandas(build_dense_index(ids_df, "key", "at")).sort_values("key")
    assert result["at"].tolist() == list(range(250))


def test_top_n_applies_partial_limit_before_shuffle(rows, capsys):
    top_n_per_group(rows, ["key"], ["value DESC"], 3, "place").explain()
    assert "Partial" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(0, 40).selectExpr("int(id) AS key", "id * 10 AS extra")
    expected = rows.join(lookup_df, "key", how).toArrow()
    with settings(spark, large_data_conf(50)):
        assert_same_rows(join_lookup(rows, lookup_df, ["key"], how).toArrow(), expected)


def test_salting_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(3000).selectExpr("id AS key", "id + 1 AS extra")
    with settings(spark, {**large_data_conf(10), **MANY_PARTITIONS_CONF}):
        result = to_pandas(
            with_expressions(
                join_lookup(facts_df, lookup_df, ["key"]),
                {"task": "spark_partition_id()"},
            )
        )
    assert result[result.key == 0].task.value_counts().max() < 300


def test_small_lookup_is_broadcast(spark, rows, capsys):
    join_lookup(
        rows, spark.createDataFrame(pd.DataFrame({"key": [1], "extra": [2]})), ["key"]
    ).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
