import math

import numpy as np
import pytest

from rankcast.operators.profiling import (
    approximate_cardinality,
    cluster_size_summary,
    find_sparse_columns,
)
from rankcast.operators.quantiles import column_medians, quantiles
from rankcast.operators.scaling import Scaler
from rankcast.operators.statistics import (
    group_statistics,
    mode_by_key,
    find_outlier_groups,
)
from rankcast.plans.hotels.lookups import approx_destination_medians
from rankcast.sources.tables import read_impressions, read_all_impressions
from tests.helpers import read_table, settings, to_pandas


@pytest.mark.parametrize("max_group_rows", ["100000", "20"])
def test_quantiles_are_exact_across_distributions(spark, max_group_rows):
    rng = np.random.default_rng(2)
    groups = {
        "wide": rng.standard_cauchy(301) * 10.0 ** rng.integers(-200, 200, 301),
        "narrow": 1.7e9 + rng.integers(0, 1000, 400),
        "discrete": rng.integers(-1, 2, 200).astype(float),
        "zeros": np.array([0.0, -0.0, 5e-324]),
        "single": np.array([-3.5]),
    }
    records = [
        (name, float(value)) for name, values in groups.items() for value in values
    ]
    df = spark.createDataFrame(
        [*records, ("single", None), ("single", math.nan)], "name string, value double"
    )
    probabilities = {"low": 0.0, "tenth": 0.1, "middle": 0.5, "high": 1.0}
    with settings(spark, {"spark.rankcast.maxGroupRows": max_group_rows}):
        result = quantiles(df, ["name"], probabilities).collect()
    assert len(result) == len(groups)
    for name, *actual in result:
        np.testing.assert_allclose(
            actual, np.quantile(groups[name], list(probabilities.values())), rtol=1e-12
        )


def test_median_of_all_null_column_is_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "a int, b double")
    assert column_medians(df, ["a", "b"]) == {"a": 1.5, "b": None}


def test_group_statistics_handles_small_and_all_null_groups(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (1, 2.0), (1, None), (2, 5.0), (3, None)], "key int, x double"
    )
    result = sorted(map(tuple, group_statistics(df, ["key"], {"x_{}": "x"}).collect()))
    assert result == [
        (1, 1.5, pytest.approx(0.70710678), 1.5),
        (2, 5.0, 0.0, 5.0),
        (3, None, None, None),
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(0, site) for site in (7, 7, 3, 3, 9)], "key int, site int"
    )
    assert tuple(mode_by_key(df, "key", "site", "rows").first()) == (0, 3, 2)


def test_second_pass_detects_masked_outlier(spark):
    df = spark.createDataFrame(
        list(enumerate([100.0] * 10 + [200.0, 1000.0])), "key int, x double"
    )
    assert sorted(
        map(tuple, find_outlier_groups(df, "key", "x", "mean").collect())
    ) == [(10, 200.0, 2), (11, 1000.0, 1)]
    assert find_outlier_groups(df.limit(1), "key", "x", "mean").isEmpty()


def test_sparse_column_threshold_is_inclusive(spark):
    df = spark.range(10).selectExpr(
        "IF(id < 6, NULL, id) AS six", "IF(id < 7, NULL, id) AS seven"
    )
    assert find_sparse_columns(df, df.columns, 0.7) == ["seven"]


def test_scalers_handle_constant_columns_and_are_invertible(spark):
    df = spark.createDataFrame(
        [(1.0, 4.0), (2.0, 4.0), (3.0, None)], "x double, flat double"
    )
    standard_scaler = Scaler.standard(df, df.columns)
    min_max_scaler = Scaler.min_max(df, df.columns, 1, 5)
    np.testing.assert_allclose(
        to_pandas(standard_scaler.transform(df)),
        [[-(1.5**0.5), 0], [0, 0], [1.5**0.5, np.nan]],
    )
    np.testing.assert_allclose(
        to_pandas(min_max_scaler.transform(df)), [[1, 1], [3, 1], [5, np.nan]]
    )
    for scaler in (standard_scaler, min_max_scaler):
        np.testing.assert_allclose(
            to_pandas(scaler.invert(scaler.transform(df))), to_pandas(df)
        )


def test_cluster_size_summary_counts_noise_separately(spark):
    df = spark.createDataFrame(
        [(label,) for label in [-1, -1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 4, 4]], "label int"
    )
    summary = cluster_size_summary(df, "label", "label = -1")
    assert summary == {
        "clusters": 4,
        "largest": 4,
        "smallest": 1,
        "mean": 2,
        "median": 3.0,
        "noise": 2,
    }


def test_approximate_cardinality_is_accurate_and_ignores_duplicates_and_order(
    spark, small
):
    impressions_df = read_impressions(spark, small)
    impressions_pdf = read_table(small, "train_impressions")
    result = to_pandas(approximate_cardinality(impressions_df)).set_index("column_name")
    exact_distinct = impressions_pdf.nunique(dropna=False)
    assert (result.non_null_count == impressions_pdf.count()).all()
    assert (
        (result.approx_distinct - exact_distinct).abs()
        <= np.maximum(1, 0.03 * exact_distinct)
    ).all()
    result_with_duplicates = to_pandas(
        approximate_cardinality(
            impressions_df.unionByName(impressions_df).repartition(3)
        )
    )
    assert (
        result_with_duplicates.approx_distinct.tolist()
        == result.approx_distinct.tolist()
    )


def test_approximate_medians_are_within_rank_error_tolerance(spark, small):
    destinations = to_pandas(read_all_impressions(spark, small)).groupby(
        "srch_destination_id"
    )
    result = approx_destination_medians(spark, small).collect()
    assert len(result) == 5 * len(destinations)
    for destination, measure, count, median in result:
        values = destinations.get_group(destination)[measure].dropna()
        assert count == len(values)
        assert (
            max((values < median).sum(), (values > median).sum()) <= 0.502 * count + 1
        )
