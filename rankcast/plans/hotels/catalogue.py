"""Per-hotel aggregates: exposure, price, quality, display position and outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.outcomes import outcome_rates
from rankcast.functions.sql import with_expressions, observe, project
from rankcast.operators.imputation import knn_impute, fill_zero, zero_fill_exprs
from rankcast.operators.panels import non_null_count
from rankcast.operators.profiling import null_fractions
from rankcast.operators.skew import join_lookup
from rankcast.operators.statistics import (
    STATISTICS,
    group_statistics,
    out_of_fold_totals,
)
from rankcast.plans.hotels.cleaning import load_repaired_impressions
from rankcast.plans.hotels.columns import (
    AFFINITY_COLUMN,
    MEASURE_COLUMNS,
    IMPRESSION_KEYS,
)
from rankcast.sources.outputs import Outputs
from rankcast.sources.tables import read_impressions, read_all_impressions

NUM_FOLDS = 5
IS_TRAINING_ROW = "side = 'train'"

EXPOSURE_COLUMNS = ("srch_count", "promotion_flag_cnt", "random_bool_cnt")
MEASURE_STAT_COLUMNS = tuple(
    f"agg_{measure}_{statistic}"
    for measure in MEASURE_COLUMNS
    for statistic in STATISTICS
)
POSITION_COLUMNS = tuple(f"position_{statistic}" for statistic in STATISTICS)
OUTCOME_COUNT_COLUMNS = ("booking_bool_cnt", "click_bool_cnt")
AFFINITY_COLUMNS = (AFFINITY_COLUMN, f"{AFFINITY_COLUMN}_median")
OUTCOME_RATE_EXPRS = outcome_rates("train_rows", "click_bool_cnt", "booking_bool_cnt")

# Features used to find similar hotels for KNN imputation of position and affinity values.
SIMILARITY_COLUMNS = (
    *EXPOSURE_COLUMNS,
    *(
        f"agg_{measure}_mean"
        for measure in MEASURE_COLUMNS
        if measure != "prop_starrating"
    ),
    "agg_price_usd_std",
    "agg_prop_location_score2_std",
    *POSITION_COLUMNS,
    *OUTCOME_COUNT_COLUMNS,
    *AFFINITY_COLUMNS,
)
KNN_IMPUTED_COLUMNS = (*POSITION_COLUMNS, *AFFINITY_COLUMNS)


def compute_hotel_statistics(
    df: DataFrame,
    row_filter: str = "TRUE",
    label_filter: str = IS_TRAINING_ROW,
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Compute all per-hotel statistics in a single aggregation over the training and scoring rows.

    `row_filter` applies to every statistic except positions, which invalid prices do not affect.
    Outcomes and positions use only rows matching `label_filter`, and positions also exclude randomly
    ordered result lists. Outcomes, positions and affinities are null when no rows qualify.
    """

    def null_unless(column: str, *conditions: str) -> str:
        return f"IF({' AND '.join(conditions)}, {column}, NULL)"

    count_exprs = {
        "srch_count": f"count_if({row_filter})",
        "promotion_flag_cnt": f"sum({null_unless('promotion_flag', row_filter)})",
        "random_bool_cnt": f"sum({null_unless('random_bool', row_filter)})",
        "train_rows": f"count_if({row_filter} AND {label_filter})",
        "click_bool_cnt": f"sum({null_unless('click_bool', row_filter, label_filter)})",
        "booking_bool_cnt": f"sum({null_unless('booking_bool', row_filter, label_filter)})",
    }
    measure_exprs = {
        **{
            f"agg_{measure}_{{}}": null_unless(measure, row_filter)
            for measure in measures
        },
        "position_{}": null_unless("display_position", label_filter, "random_bool = 0"),
        f"{AFFINITY_COLUMN}_{{}}": null_unless(
            AFFINITY_COLUMN, row_filter, IS_TRAINING_ROW
        ),
    }
    stats_df = group_statistics(df, ["prop_id"], measure_exprs, count_exprs).filter(
        "srch_count > 0"
    )
    stats_df = fill_zero(
        stats_df, [name for name in MEASURE_STAT_COLUMNS if name in stats_df.columns]
    )
    return stats_df.withColumnRenamed(f"{AFFINITY_COLUMN}_mean", AFFINITY_COLUMN).drop(
        f"{AFFINITY_COLUMN}_std"
    )


def write_hotel_table(
    repaired_df: DataFrame, outputs: Outputs, label_filter: str = IS_TRAINING_ROW
) -> DataFrame:
    """Build and write `hotel_table`, and report the null fractions remaining after KNN imputation."""
    stats_df = compute_hotel_statistics(repaired_df, "valid_price", label_filter)
    columns = (
        *EXPOSURE_COLUMNS,
        *MEASURE_STAT_COLUMNS,
        *POSITION_COLUMNS,
        *OUTCOME_COUNT_COLUMNS,
        *AFFINITY_COLUMNS,
    )
    imputed_df, null_metrics = observe(
        knn_impute(stats_df, "prop_id", SIMILARITY_COLUMNS, KNN_IMPUTED_COLUMNS),
        null_fractions(columns),
    )
    hotels_df = project(
        fill_zero(imputed_df, [*KNN_IMPUTED_COLUMNS, *OUTCOME_COUNT_COLUMNS]),
        "prop_id",
        *columns,
        OUTCOME_RATE_EXPRS,
    )
    written_df = outputs.table("hotel_table", hotels_df)
    outputs.report("hotel_null_shares", null_metrics.get)
    return written_df


def compute_out_of_fold_outcomes(df: DataFrame) -> DataFrame:
    """Compute out-of-fold row, click and booking counts for each hotel and `fold`."""
    agg_exprs = {
        "other_rows": "count(*)",
        "other_clicks": "sum(click_bool)",
        "other_bookings": "sum(booking_bool)",
    }
    return out_of_fold_totals(df, "prop_id", "fold", NUM_FOLDS, agg_exprs)


def build_hotel_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete per-hotel table used by ranking and segmentation.

    Impressions are cleaned first. Missing positions and affinities are imputed from the five most
    similar hotels, and click and booking totals are converted to smoothed rates.
    """
    outputs = Outputs(spark, output_dir)
    return write_hotel_table(
        load_repaired_impressions(spark, data_dir, outputs), outputs
    )


def hotel_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each hotel's exposure and its price, quality and position statistics, without outcomes."""
    stats_df = compute_hotel_statistics(read_all_impressions(spark, data_dir))
    profile_df = project(
        stats_df, "prop_id", *EXPOSURE_COLUMNS, *MEASURE_STAT_COLUMNS, *POSITION_COLUMNS
    )
    return Outputs(spark, output_dir).table("hotel_profile", profile_df)


def hotel_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's click and booking totals and smoothed rates; rates are 1 for hotels without labels."""
    stats_df = fill_zero(
        compute_hotel_statistics(read_all_impressions(spark, data_dir), measures=()),
        OUTCOME_COUNT_COLUMNS,
    )
    return project(
        stats_df,
        "prop_id",
        "train_rows",
        "click_bool_cnt",
        "booking_bool_cnt",
        *AFFINITY_COLUMNS,
        OUTCOME_RATE_EXPRS,
    )


def out_of_fold_hotel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hotel rates for each training (search, hotel) pair from the four folds that exclude its search.

    Including a row's own outcome in its rates would leak the target to the ranker.
    """
    train_df = with_expressions(
        read_impressions(spark, data_dir), {"fold": f"int(pmod(srch_id, {NUM_FOLDS}))"}
    )
    count_columns = ("other_rows", "other_clicks", "other_bookings")
    pairs_df = project(train_df, *IMPRESSION_KEYS, "fold").distinct()
    joined_df = join_lookup(
        pairs_df,
        compute_out_of_fold_outcomes(train_df),
        ["prop_id", "fold"],
        sized_by=train_df,
    )
    return with_expressions(
        project(joined_df, *IMPRESSION_KEYS, "fold", zero_fill_exprs(count_columns)),
        outcome_rates(*count_columns),
    )


def impute_hotels_by_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each hotel's missing position and affinity values from the five most similar hotels that have them."""
    stats_df = compute_hotel_statistics(read_all_impressions(spark, data_dir))
    hotels_df = project(
        stats_df,
        "prop_id",
        *SIMILARITY_COLUMNS,
        {"observed": non_null_count(KNN_IMPUTED_COLUMNS)},
    )
    imputed_df = knn_impute(
        hotels_df, "prop_id", SIMILARITY_COLUMNS, KNN_IMPUTED_COLUMNS
    )
    return project(
        imputed_df,
        "prop_id",
        *KNN_IMPUTED_COLUMNS,
        {"filled_values": f"{non_null_count(KNN_IMPUTED_COLUMNS)} - observed"},
    )


JOBS = (
    build_hotel_table,
    hotel_profile,
    hotel_outcome_rates,
    out_of_fold_hotel_rates,
    impute_hotels_by_neighbours,
)
