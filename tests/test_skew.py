from pyspark.sql.functions import spark_partition_id

from rankcast.operators import skew
from rankcast.runtime import materialize
from tests.helpers import large_data_conf, executed_plans, settings


def test_detects_hot_keys_for_every_key_set(spark):
    df = spark.range(100).selectExpr(
        "IF(id < 40, NULL, id) AS a", "id % 2 AS b", "id AS c"
    )
    with settings(spark, large_data_conf(10)):
        stats = skew.HotKeyStats(df, ["a"], ["b", "a"], ["c"], ["b"])
        hot_keys = [
            set(stats.hot(keys).select(*keys, "_rows").collect())
            for keys in stats.key_sets
        ]
    assert hot_keys == [
        {(None, 40)},
        {(0, None, 20), (1, None, 20)},
        set(),
        {(0, 50), (1, 50)},
    ]


def test_salting_distributes_duplicate_rows_and_hot_keys_beyond_list_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    facts_df = spark.range(0, 400, 1, 16).selectExpr("id % 4 AS key")
    lookup_df = spark.range(3).selectExpr("id AS key", "id")
    with settings(
        spark, {**large_data_conf(10), "spark.sql.adaptive.enabled": "false"}
    ):
        joined_rows = (
            skew.join_lookup(facts_df, lookup_df, ["key"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.key for row in joined_rows) == sorted([0, 1, 2, 3] * 100)
    assert all(row.id == (row.key if row.key < 3 else None) for row in joined_rows)
    assert all(
        len({row.task for row in joined_rows if row.key == key}) > 1 for key in range(4)
    )


def test_lookup_above_size_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_VALUES", 50)
    with executed_plans(spark) as plans:
        assert (
            len(
                skew.join_lookup(
                    spark.range(200), materialize(spark.range(100)), ["id"], "inner"
                ).collect()
            )
            == 100
        )
    assert not any("Broadcast" in plan for plan in plans)
