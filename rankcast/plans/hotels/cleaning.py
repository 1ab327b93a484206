"""Impression cleaning: price normalization, missing value imputation and column selection.

Cleaning rules are fitted once and applied to both the training and scoring splits to avoid
training-serving skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.sql import with_expressions, literal, project, quoted
from rankcast.operators.imputation import (
    GroupMeanImputer,
    RegressionImputer,
    fill_zero,
    fit_chained_imputers,
    compute_fill_values,
)
from rankcast.operators.profiling import null_profile
from rankcast.operators.skew import flag_members
from rankcast.operators.statistics import find_outlier_groups
from rankcast.plans.hotels.columns import (
    AFFINITY_COLUMN,
    HISTORY_FLAG,
    IMPRESSION_KEYS,
    VISITOR_HISTORY_COLUMNS,
    LOW_NULL_COLUMNS,
)
from rankcast.runtime import run_concurrently, map_concurrently, materialize
from rankcast.sources.outputs import Outputs
from rankcast.sources.tables import (
    OPTIONAL_IMPRESSION_COLUMNS,
    OUTCOME_COLUMNS,
    SIDES,
    union_sides,
    read_impressions,
    read_all_impressions,
)

MAX_NULL_FRACTION = 0.7
MAX_PRICE = 100_000
# Null prices count as valid, since a missing price is not evidence of an error.
IS_VALID_PRICE = f"coalesce(price_usd != 0 AND price_usd <= {MAX_PRICE}, TRUE)"

DISTANCE_COLUMN = "orig_destination_distance"
COUNTRY_PAIR_KEYS = ("visitor_location_country_id", "prop_country_id")
# Predictor columns for each score, in imputation order.
SCORE_PREDICTORS = {
    "prop_location_score2": ("prop_location_score1", "price_usd"),
    "prop_review_score": (
        "prop_starrating",
        "prop_location_score1",
        "prop_location_score2",
        "price_usd",
        "prop_brand_bool",
    ),
}
CLEANED_COLUMNS = (
    *(name for name in LOW_NULL_COLUMNS if name != AFFINITY_COLUMN),
    *HISTORY_FLAG,
)


def find_total_price_countries(df: DataFrame) -> DataFrame:
    """Find countries whose mean nightly price is so high that their prices likely cover the whole stay."""
    nightly_price = "try_divide(price_usd, srch_length_of_stay)"
    return find_outlier_groups(
        df, "prop_country_id", nightly_price, "price_mean_per_country"
    )


def with_nightly_prices(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Divide prices by the length of stay in the given countries, and add `converted` and `valid_price`."""
    flagged_df = flag_members(df, countries_df, ["prop_country_id"], "converted")
    nightly_price = (
        "IF(converted, try_divide(price_usd, srch_length_of_stay), price_usd)"
    )
    return with_expressions(
        with_expressions(
            flagged_df, {"raw_price_usd": "price_usd", "price_usd": nightly_price}
        ),
        {"valid_price": IS_VALID_PRICE},
    )


def drop_invalid_training_rows(df: DataFrame) -> DataFrame:
    """Drop training rows with an invalid price. Scoring rows are never dropped."""
    return df.filter("valid_price OR side = 'score'")


def _impute_scores(df: DataFrame, imputers: list[RegressionImputer]) -> DataFrame:
    return reduce(lambda acc, imputer: imputer.transform(acc), imputers, df)


@dataclass(frozen=True)
class CleaningRules:
    """The fitted price normalization rule and the imputers fitted on rows with a valid price."""

    countries: DataFrame
    distance: GroupMeanImputer
    scores: list[RegressionImputer]

    @classmethod
    def fit(cls, df: DataFrame, outputs: Outputs) -> CleaningRules:
        """Fit the price rule, then fit the imputers on the normalized prices, and save them all for `load`."""
        countries_df = outputs.table(
            "outlier_countries", find_total_price_countries(df)
        )
        valid_df = with_nightly_prices(df, countries_df).filter("valid_price")
        distance_imputer, score_imputers = run_concurrently(
            df.sparkSession,
            lambda: GroupMeanImputer.fit(valid_df, COUNTRY_PAIR_KEYS, DISTANCE_COLUMN),
            lambda: fit_chained_imputers(valid_df, SCORE_PREDICTORS),
        )
        outputs.table("distance_means", distance_imputer.means)
        outputs.report("score_fills", [asdict(imputer) for imputer in score_imputers])
        return cls(countries_df, distance_imputer, score_imputers)

    @classmethod
    def load(cls, outputs: Outputs) -> CleaningRules:
        distance_imputer = GroupMeanImputer(
            COUNTRY_PAIR_KEYS, DISTANCE_COLUMN, outputs.read("distance_means")
        )
        score_imputers = [
            RegressionImputer(**params) for params in outputs.read_report("score_fills")
        ]
        return cls(outputs.read("outlier_countries"), distance_imputer, score_imputers)

    def repair(self, df: DataFrame) -> DataFrame:
        """Normalize prices and apply the imputers. All rows are kept and flagged with `valid_price`."""
        return _impute_scores(
            self.distance.transform(with_nightly_prices(df, self.countries)),
            self.scores,
        )


def load_repaired_impressions(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Load both splits, then fit and apply `CleaningRules`. Lookups are built from this, before zero-filling."""
    impressions_df = read_all_impressions(spark, data_dir)
    return CleaningRules.fit(impressions_df, outputs).repair(impressions_df)


def write_repaired_impressions(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Write the result of `load_repaired_impressions` as `repaired`, for jobs that would otherwise recompute it."""
    columns = dict.fromkeys(
        ("side", "valid_price", *LOW_NULL_COLUMNS, *VISITOR_HISTORY_COLUMNS)
    )
    return outputs.table(
        "repaired",
        project(load_repaired_impressions(spark, data_dir, outputs), *columns),
    )


def build_cleaned_impressions(
    repaired_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop invalid training rows, zero-fill remaining nulls, and select `side`, `extra_columns` and `CLEANED_COLUMNS`."""
    nullable_columns = [
        name
        for name in (*OPTIONAL_IMPRESSION_COLUMNS, "price_usd")
        if name in CLEANED_COLUMNS
    ]
    filled_df = fill_zero(
        with_expressions(drop_invalid_training_rows(repaired_df), HISTORY_FLAG),
        nullable_columns,
    )
    return project(
        filled_df,
        "side",
        *extra_columns,
        *(name for name in CLEANED_COLUMNS if name in filled_df.columns),
    )


def write_cleaned(repaired_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Write `train_cleaned` and `score_cleaned` with reports of their non-null counts, and return their union."""
    cleaned_df = build_cleaned_impressions(repaired_df)

    def write_split(split: str) -> DataFrame:
        columns = [
            name
            for name in CLEANED_COLUMNS
            if split == "train" or name not in OUTCOME_COLUMNS
        ]
        count_exprs = {name: f"count({quoted(name)})" for name in columns}
        return outputs.table(
            f"{split}_cleaned",
            project(cleaned_df.filter(f"side = '{split}'"), *columns),
            count_exprs,
        )

    return project(
        union_sides(*map_concurrently(outputs.spark, write_split, SIDES)),
        "side",
        *CLEANED_COLUMNS,
    )


def clean_impressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean both impression tables, fill their missing values and write them.

    Whole-stay prices are converted to nightly prices, and training rows priced at 0 or above 100,000
    are dropped. Missing distances are imputed with the country pair's mean, missing location and review
    scores are imputed by regression, and remaining nulls are filled with 0.
    """
    outputs = Outputs(spark, output_dir)
    return write_cleaned(load_repaired_impressions(spark, data_dir, outputs), outputs)


def first_clean_impressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both impression tables without their sparse columns, and return a null profile of every column.

    Visitor history is flagged and zero-filled first. Columns that are at least 70 percent null in the
    training split are dropped from both splits, except the affinity score.
    """
    outputs = Outputs(spark, output_dir)
    split_dfs = {
        split: fill_zero(
            with_expressions(read_impressions(spark, data_dir, split), HISTORY_FLAG),
            VISITOR_HISTORY_COLUMNS,
        )
        for split in SIDES
    }
    profile_df = materialize(union_sides(*map(null_profile, split_dfs.values())))
    candidates_df = profile_df.filter(
        f"side = 'train' AND column_name != {literal(AFFINITY_COLUMN)}"
    )
    sparse_df = candidates_df.filter(f"null_share >= {literal(MAX_NULL_FRACTION)}")
    dropped_columns = [row["column_name"] for row in sparse_df.collect()]
    map_concurrently(
        spark,
        lambda split: outputs.table(
            f"{split}_impressions", split_dfs[split].drop(*dropped_columns)
        ),
        SIDES,
    )
    is_kept = f"NOT array_contains(CAST({literal(dropped_columns)} AS array<string>), column_name)"
    metric_columns = ("row_count", "null_count", "null_share", "zero_count")
    return project(
        profile_df, "side", "column_name", *metric_columns, {"kept": is_kept}
    )


def price_outlier_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find and write the countries that appear to quote prices for the whole stay.

    Pass 1 flags mean nightly prices more than one standard deviation above the average across countries;
    pass 2 repeats the check on the remaining countries at two standard deviations.
    """
    countries_df = find_total_price_countries(read_all_impressions(spark, data_dir))
    return Outputs(spark, output_dir).table("outlier_countries", countries_df)


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and nightly prices with a `converted` flag, excluding training rows with an invalid price."""
    impressions_df = read_all_impressions(spark, data_dir)
    normalized_df = drop_invalid_training_rows(
        with_nightly_prices(impressions_df, find_total_price_countries(impressions_df))
    )
    return project(
        normalized_df,
        "side",
        *IMPRESSION_KEYS,
        "prop_country_id",
        "raw_price_usd",
        "price_usd",
        "converted",
    )


def impute_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing distances with the mean for the same visitor country and hotel country."""
    impressions_df = with_expressions(
        read_all_impressions(spark, data_dir),
        {"was_missing": f"{DISTANCE_COLUMN} IS NULL"},
    )
    imputed_df = GroupMeanImputer.fit(
        impressions_df, COUNTRY_PAIR_KEYS, DISTANCE_COLUMN
    ).transform(impressions_df)
    imputed_flag = {"was_filled": f"was_missing AND {DISTANCE_COLUMN} IS NOT NULL"}
    return project(
        imputed_df,
        "side",
        *IMPRESSION_KEYS,
        *COUNTRY_PAIR_KEYS,
        DISTANCE_COLUMN,
        imputed_flag,
    )


def impute_scores_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing location scores, then review scores, with regressions fitted on rows with a valid raw price."""
    score_by_flag = {
        "location_filled": "prop_location_score2",
        "review_filled": "prop_review_score",
    }
    impressions_df = with_expressions(
        read_all_impressions(spark, data_dir),
        {flag: f"{score} IS NULL" for flag, score in score_by_flag.items()},
    )
    imputed_df = _impute_scores(
        impressions_df,
        fit_chained_imputers(impressions_df.filter(IS_VALID_PRICE), SCORE_PREDICTORS),
    )
    imputed_flags = {
        flag: f"{flag} AND {score} IS NOT NULL" for flag, score in score_by_flag.items()
    }
    return project(
        imputed_df, "side", *IMPRESSION_KEYS, *SCORE_PREDICTORS, imputed_flags
    )


def impute_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three imputation strategies for the score and distance columns: training median, training mean and zero."""
    columns = ("prop_review_score", "prop_location_score2", DISTANCE_COLUMN)
    strategies = ("median", "mean", "zero")
    train_df = read_impressions(spark, data_dir)
    fill_values_per_strategy = map_concurrently(
        spark,
        lambda strategy: compute_fill_values(train_df, columns, strategy),
        strategies,
    )
    fill_exprs = {
        f"{column}_by_{strategy}": f"coalesce({column}, {literal(fill_values[column])})"
        for column in columns
        for strategy, fill_values in zip(strategies, fill_values_per_strategy)
    }
    return project(
        read_all_impressions(spark, data_dir), "side", *IMPRESSION_KEYS, fill_exprs
    )


JOBS = (
    clean_impressions,
    first_clean_impressions,
    price_outlier_countries,
    normalize_prices,
    impute_distance,
    impute_scores_by_regression,
    impute_column_statistics,
)
