"""Lookup tables by country, destination and calendar part, built from both train and test impressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.calendar import calendar_parts
from rankcast.functions.sql import Formulas, aggregate, melt, project
from rankcast.operators.imputation import fill_zero
from rankcast.operators.statistics import group_statistics, mode_by_key
from rankcast.plans.hotels.columns import MEASURE_COLUMNS
from rankcast.runtime import ensure_min_partitions
from rankcast.sources.outputs import Outputs
from rankcast.sources.tables import read_all_impressions

# Accuracy for percentile_approx: the relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def _compute_location_statistics(
    impressions: DataFrame,
    key: str,
    suffix: str,
    measures: Sequence[str],
    extra_aggs: Formulas | None = None,
) -> DataFrame:
    stats_df = group_statistics(
        impressions,
        [key],
        {f"{name}_{{}}_{suffix}": name for name in measures},
        extra_aggs,
    )
    return fill_zero(stats_df, stats_df.columns[1:])


def build_destination_table(
    impressions: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute the row count and each measure's mean, standard deviation and median per destination (0 if undefined)."""
    return _compute_location_statistics(
        impressions,
        "srch_destination_id",
        "dest",
        measures,
        {"srch_destination_id_cnt": "count(*)"},
    )


def usual_sites(impressions: DataFrame) -> DataFrame:
    """Return the most frequent site and its row count per visitor country, breaking ties by lowest site ID."""
    return mode_by_key(
        impressions, "visitor_location_country_id", "site_id", "site_country_cnt"
    )


def modal_site_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the most frequent site per visitor country, so that visits to other sites can be flagged."""
    return Outputs(spark, output_dir).table(
        "usual_sites", usual_sites(read_all_impressions(spark, data_dir))
    )


def country_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean, standard deviation and exact median of price, location, stars and reviews per hotel country."""
    stats_df = _compute_location_statistics(
        read_all_impressions(spark, data_dir),
        "prop_country_id",
        "ctry",
        MEASURE_COLUMNS,
    )
    return Outputs(spark, output_dir).table("countries", stats_df)


def destination_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the impression count and the mean, standard deviation and exact median of price and quality per destination."""
    return Outputs(spark, output_dir).table(
        "destinations", build_destination_table(read_all_impressions(spark, data_dir))
    )


def approx_destination_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median price and quality per destination in a single scan, using a bounded quantile sketch per group."""
    impressions = ensure_min_partitions(
        project(
            read_all_impressions(spark, data_dir),
            "srch_destination_id",
            *MEASURE_COLUMNS,
        )
    )
    return aggregate(
        melt(impressions, ["srch_destination_id"], MEASURE_COLUMNS, "measure_name"),
        ["srch_destination_id", "measure_name"],
        {
            "value_count": "count(value)",
            "approx_median": f"coalesce(percentile_approx(value, 0.5, {MEDIAN_ACCURACY}), 0D)",
        },
    )


def hotel_calendar_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write impression counts per hotel by month, day of month, hour and weekday, partitioned by calendar part.

    `hist_srch_id` counts all rows; `hist_click_bool` counts labelled rows, whether clicked or not.
    """
    calendar_df = project(
        read_all_impressions(spark, data_dir),
        "prop_id",
        "click_bool",
        calendar_parts("date_time"),
    )
    counts = aggregate(
        calendar_df.unpivot(
            ["prop_id", "click_bool"], None, "calendar_part", "part_value"
        ),
        ["prop_id", "calendar_part", "part_value"],
        {"hist_srch_id": "count(*)", "hist_click_bool": "count(click_bool)"},
    )
    return Outputs(spark, output_dir).table(
        "calendar_counts", counts, folders_by="calendar_part"
    )


JOBS = (
    modal_site_by_country,
    country_statistics,
    destination_statistics,
    approx_destination_medians,
    hotel_calendar_counts,
)
