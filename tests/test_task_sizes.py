import pytest

from rankcast.operators import skew
from rankcast.operators.windows import GroupAggregate, with_window_columns
from tests.helpers import large_data_conf, settings, to_pandas


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_SORT", 400)
    with settings(spark, large_data_conf(1000)):
        yield spark.range(6000).selectExpr("id", "id DIV 3 AS key")


def collect_with_partition_ids(df):
    return to_pandas(df.selectExpr("*", "spark_partition_id() AS task"))


def test_window_partition_count_scales_with_row_count(rows):
    result = collect_with_partition_ids(
        with_window_columns(rows, ["key"], {"lowest": GroupAggregate("min(id)")})
    )
    assert len(result) == 6000 and (result.lowest == 3 * result.key).all()
    assert result.task.value_counts().max() < 600


def test_shuffle_join_partition_count_scales_with_row_count(spark, rows):
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    result = collect_with_partition_ids(
        skew.join_lookup(
            rows, lookup_df, ["key"], sized_by=skew.HotKeyStats(rows, ["key"])
        )
    )
    assert len(result) == 6000 and (result.value == -result.key).all()
    assert result.task.value_counts().max() < 600
