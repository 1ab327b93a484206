"""Implicit ratings per search and hotel segment, derived from clicks, and a model that predicts them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.sql import aggregate, aggregate_row, with_expressions, project
from rankcast.models.factorization import BiasedFactorization
from rankcast.operators.metrics import regression_metrics
from rankcast.operators.sampling import hold_out_last
from rankcast.operators.scaling import Scaler
from rankcast.operators.skew import join_lookup
from rankcast.plans.hotels.columns import IMPRESSION_KEYS
from rankcast.plans.hotels.segments import segment_hotels
from rankcast.runtime import run_concurrently, materialize
from rankcast.sources.outputs import Outputs
from rankcast.sources.tables import read_impressions

UNCLICKED_RATING = -1.0
TOP_RATING = 5.0
RATING_KEYS = ("srch_id", "segment")
# Rule-based segment ID that encodes the star rating, floored location score and hotel chain flag.
RULE_SEGMENT_EXPR = (
    "int(100 * prop_starrating + 10 * floor(prop_location_score1) + prop_brand_bool)"
)


def build_segment_ratings(impressions: DataFrame) -> DataFrame:
    """Derive a rating per search and segment from clicks, holding out each search's four highest segment IDs.

    Click counts are min-max scaled to [0, 5] over the whole table, then 0 is mapped to -1. `log_rating`
    is an alternative rating in which a booking counts as four extra clicks.
    """
    agg_exprs = {"click_count": "sum(click_bool)", "booking_count": "sum(booking_bool)"}
    counts = materialize(aggregate(impressions, RATING_KEYS, agg_exprs))
    scaled_clicks = Scaler.min_max(counts, ["click_count"], 0.0, TOP_RATING).scaled(
        "click_count"
    )
    rating_exprs = {
        "log_rating": "ln(4 * booking_count + click_count + 1)",
        "rating": f"coalesce(nullif({scaled_clicks}, 0D), {UNCLICKED_RATING}D)",
    }
    return hold_out_last(with_expressions(counts, rating_exprs), *RATING_KEYS)


def predict_ratings(ratings: DataFrame, outputs: Outputs) -> DataFrame:
    """Fit the rating model on the "train" split and add `predicted_rating` to every row.

    Saves the model and reports its test metrics. Raises RuntimeError if the reloaded model does not
    reproduce the predictions.
    """
    train_df, validation_df = (
        ratings.filter(f"split = '{split}'") for split in ("train", "valid")
    )
    model = BiasedFactorization.fit(
        train_df, validation_df, *RATING_KEYS, "rating", (UNCLICKED_RATING, TOP_RATING)
    )
    model_outputs = outputs.within("rating_model")
    predictions, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table(
            "predicted_ratings", model.transform(ratings, "predicted_rating")
        ),
        lambda: model.save(model_outputs),
    )
    reloaded_predictions = BiasedFactorization.load(model_outputs).transform(
        predictions, "again"
    )
    metric_exprs = regression_metrics("rating", "predicted_rating")
    metric_exprs["positive_predictions"] = "count_if(predicted_rating > 0)"
    test_metrics, predictions_match = run_concurrently(
        outputs.spark,
        lambda: aggregate_row(predictions.filter("split = 'test'"), metric_exprs),
        reloaded_predictions.filter("NOT again <=> predicted_rating").isEmpty,
    )
    if not predictions_match:
        raise RuntimeError(
            f"the model in {model_outputs.folder} does not reproduce its predictions"
        )
    outputs.report("test_errors", test_metrics)
    return predictions


def segment_ratings_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ratings per search and rule-based segment with a holdout split, excluding hotels with no star rating."""
    rated_impressions = read_impressions(spark, data_dir).filter("prop_starrating != 0")
    return build_segment_ratings(
        with_expressions(rated_impressions, {"segment": RULE_SEGMENT_EXPR})
    )


def factorize_segment_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict ratings per search and rule-based segment using biased matrix factorisation."""
    ratings = project(
        segment_ratings_holdout(spark, data_dir),
        *RATING_KEYS,
        "rating",
        "held_out",
        "split",
    )
    return predict_ratings(ratings, Outputs(spark, output_dir))


def segment_and_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the hotels, predict ratings per search and segment, and join them back to the search-hotel pairs.

    Segment-level ratings are far denser than hotel-level clicks. Hotels without a segment get nulls.
    """
    outputs = Outputs(spark, output_dir)
    agg_exprs = {"click_bool": "sum(click_bool)", "booking_bool": "sum(booking_bool)"}
    segments, interactions = run_concurrently(
        spark,
        lambda: project(
            segment_hotels(spark, data_dir, outputs.folder), "prop_id", "segment"
        ),
        lambda: materialize(
            aggregate(read_impressions(spark, data_dir), IMPRESSION_KEYS, agg_exprs)
        ),
    )
    pairs = join_lookup(interactions, segments, ["prop_id"])
    ratings = project(
        build_segment_ratings(pairs.filter("segment IS NOT NULL")),
        *RATING_KEYS,
        "rating",
        "split",
    )
    rated_pairs = join_lookup(pairs, predict_ratings(ratings, outputs), RATING_KEYS)
    return project(
        rated_pairs,
        *IMPRESSION_KEYS,
        {"click_count": "click_bool"},
        "segment",
        "rating",
        "split",
        "predicted_rating",
    )


JOBS = (segment_ratings_holdout, factorize_segment_ratings, segment_and_recommend)
