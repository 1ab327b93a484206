"""Exploratory data analysis reports on hotel impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.sql import aggregate, with_expressions, literal, melt, project
from rankcast.operators import profiling
from rankcast.operators.windows import add_row_number
from rankcast.plans.hotels.columns import (
    AFFINITY_COLUMN,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    IMPRESSION_KEYS,
    TRIP_COLUMNS,
)
from rankcast.runtime import materialize
from rankcast.sources.tables import SIDES, union_sides, read_impressions

_OUTCOME_SUMS = {"click_count": "sum(click_bool)", "booking_count": "sum(booking_bool)"}
_SLICE_FILTERS = {
    "all": "TRUE",
    "clicked": "click_bool != 0",
    "booked": "booking_bool != 0",
}
# Unpivots a search-hotel pair into two rows: one for the search ID and one for the hotel ID.
_STACK_NODE_IDS = "stack(2, 'hotels_per_search', srch_id, 'searches_per_hotel', prop_id) AS (degree_kind, id)"
_IS_SEARCH = "degree_kind = 'hotels_per_search'"


def search_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click and booking rates per search, and audit revenue against the booking flag.

    If `null_revenue_rows` exceeds `unbooked_rows`, some bookings have null revenue.
    """
    audit_exprs = {
        "null_revenue_rows": "count_if(gross_bookings_usd IS NULL)",
        "unbooked_rows": "count_if(booking_bool = 0)",
    }
    searches = aggregate(
        read_impressions(spark, data_dir),
        ["srch_id"],
        {**_OUTCOME_SUMS, "revenue": "sum(gross_bookings_usd)", **audit_exprs},
    )
    return project(
        searches,
        {
            "searches": "count(*)",
            "clicked_pct": "100 * avg(int(click_count > 0))",
            "booked_pct": "100 * avg(int(booking_count > 0))",
            "mean_clicks": "avg(click_count)",
            "max_clicks": "max(click_count)",
            "mean_bookings": "avg(booking_count)",
            "max_bookings": "max(booking_count)",
            "revenue_usd": "coalesce(sum(revenue), 0D)",
            **{name: f"coalesce(sum({name}), 0)" for name in audit_exprs},
        },
    )


def interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and sparsity of the search-hotel interaction matrix for impressions, clicks and bookings.

    Every slice computes sparsity over the total search count, since any search could have led to a click.
    """
    pairs = aggregate(
        read_impressions(spark, data_dir),
        IMPRESSION_KEYS,
        {
            f"rows_{name}": f"count_if({condition})"
            for name, condition in _SLICE_FILTERS.items()
        },
    )
    node_aggs, slice_aggs = {}, {}
    for name in _SLICE_FILTERS:
        node_aggs |= {
            f"rows_{name}": f"sum(rows_{name})",
            f"pairs_{name}": f"count_if(rows_{name} > 0)",
        }
        slice_aggs[f"slice_{name}"] = f"""struct(
            '{name}' AS slice_name,
            count_if({_IS_SEARCH} AND rows_{name} > 0) AS searches,
            count_if(NOT {_IS_SEARCH} AND rows_{name} > 0) AS hotels,
            coalesce(sum(IF({_IS_SEARCH}, rows_{name}, 0)), 0) AS row_count,
            coalesce(sum(IF({_IS_SEARCH}, pairs_{name}, 0)), 0) AS pairs)"""
    node_counts = aggregate(
        pairs.selectExpr("*", _STACK_NODE_IDS), ["degree_kind", "id"], node_aggs
    )
    slices = project(node_counts, slice_aggs).selectExpr(
        f"inline(array({', '.join(slice_aggs)}))", "slice_all.searches AS total"
    )
    return with_expressions(
        slices, {"sparsity": "1 - try_divide(pairs, double(total) * hotels)"}
    ).drop("total")


def hotel_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of twelve per-hotel exposure, outcome, price, quality and position statistics."""
    agg_exprs = {
        "srch_count": "count(*)",
        **{
            name: f"sum({name})"
            for name in ("promotion_flag", "random_bool", "click_bool", "booking_bool")
        },
        **{name: f"avg({name})" for name in (AFFINITY_COLUMN, *MEASURE_COLUMNS)},
        "display_position": "avg(IF(random_bool = 0, display_position, NULL))",
    }
    hotels = aggregate(read_impressions(spark, data_dir), ["prop_id"], agg_exprs)
    return profiling.correlation_matrix(hotels, list(agg_exprs), "hotels")


def search_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions to one row per search, with trip, party size, outcome and log-transformed columns."""
    trip_aggs = {name: f"max({name})" for name in TRIP_COLUMNS}
    agg_exprs = {"row_count": "count(*)", **_OUTCOME_SUMS, **trip_aggs}
    searches = aggregate(read_impressions(spark, data_dir), ["srch_id"], agg_exprs)
    log_exprs = {
        f"log_{name}": f"ln({name})" for name in (*TRIP_COLUMNS[:3], "click_count")
    }
    return with_expressions(
        searches,
        {**log_exprs, "log_srch_children_count": "ln(srch_children_count + 1L)"},
    )


def profile_impression_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing values and exact distinct count of every column in both the train and test sets."""
    profiles = [
        profiling.cardinality_profile(read_impressions(spark, data_dir, side))
        for side in SIDES
    ]
    return project(union_sides(*profiles), "side", *profiles[0].columns)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in a single scan, without shuffling any values."""
    return profiling.approximate_cardinality(read_impressions(spark, data_dir))


def describe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric measure."""
    long_df = melt(
        read_impressions(spark, data_dir), [], NUMERIC_COLUMNS, "column_name"
    )
    return profiling.describe_by_key(long_df, "column_name", "value_count")


def _compute_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hotels per search and distinct searches per hotel, returning the counts as `value`."""
    pairs = project(read_impressions(spark, data_dir), *IMPRESSION_KEYS).distinct()
    return materialize(
        aggregate(
            pairs.selectExpr(_STACK_NODE_IDS),
            ["degree_kind", "id"],
            {"value": "double(count(*))"},
        )
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distributions of hotels per search and searches per hotel."""
    percentiles = {
        f"p{percent:02d}": percent / 100 for percent in (5, 10, 25, 50, 75, 90, 95)
    }
    return profiling.describe_by_key(
        _compute_degrees(spark, data_dir), "degree_kind", "degree_count", percentiles
    )


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of hotels per search (up to the 99th percentile) and searches per hotel (up to the 90th)."""
    upper_quantiles = {"hotels_per_search": 0.99, "searches_per_hotel": 0.90}
    histogram = profiling.clipped_histogram(
        _compute_degrees(spark, data_dir), "degree_kind", upper_quantiles
    )
    return histogram.withColumnRenamed("value_count", "degree_count")


def hotel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hotels by the number and share of searches they appear in."""
    degrees = _compute_degrees(spark, data_dir)
    search_count = literal(degrees.filter(_IS_SEARCH).count())
    reach_exprs = {
        "prop_id": "id",
        "cnt_users": "bigint(value)",
        "pct_users": f"try_divide(value, {search_count})",
    }
    return add_row_number(
        project(degrees.filter(f"NOT {_IS_SEARCH}"), reach_exprs),
        ["cnt_users DESC", "prop_id"],
        "reach_rank",
    )


JOBS = (
    search_conversion_report,
    interaction_summary,
    hotel_correlations,
    search_profiles,
    profile_impression_columns,
    approx_column_cardinality,
    describe_impressions,
    degree_distribution,
    degree_histogram,
    hotel_reach,
)
