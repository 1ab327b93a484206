import numpy as np
import pytest
from rankcast.operators.sampling import fraction_to_count
from rankcast.plans.hotels import ratings
from tests.helpers import pairwise_distances, read_table, standardize, to_pandas


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def assert_rmse_near_mean_baseline(predictions):
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    assert predictions.predicted_rating.between(-1, 5).all()
    assert rmse(train.rating, train.predicted_rating) < rmse(
        train.rating, train.rating.mean()
    )
    assert rmse(test.rating, test.predicted_rating) < 1.03 * rmse(
        test.rating, train.rating.mean()
    )


def test_derives_ratings_from_clicks_and_holds_out_last_four_segments(spark, awkward):
    impressions = read_table(awkward, "train_impressions").query("prop_starrating != 0")
    impressions["segment"] = (
        100 * impressions.prop_starrating
        + 10 * np.floor(impressions.prop_location_score1)
        + impressions.prop_brand_bool
    )
    totals = (
        impressions.groupby(["srch_id", "segment"])[["click_bool", "booking_bool"]]
        .sum()
        .reset_index()
    )
    result = to_pandas(ratings.segment_ratings_holdout(spark, awkward)).sort_values(
        ["srch_id", "segment"]
    )
    np.testing.assert_array_equal(result.iloc[:, :4], totals)
    np.testing.assert_allclose(
        result.rating, (5 * totals.click_bool / totals.click_bool.max()).replace(0, -1)
    )
    np.testing.assert_allclose(
        result.log_rating, np.log1p(4 * totals.booking_bool + totals.click_bool)
    )
    np.testing.assert_array_equal(
        result.held_out, totals.groupby("srch_id").cumcount(ascending=False) < 4
    )
    assert ((result.split == "train") != result.held_out).all()
    assert (result.split == "valid").sum() == fraction_to_count(
        int(result.held_out.sum()), 0.5
    )


def test_cold_start_searches_fall_back_to_segment_baseline(spark, small):
    predictions = to_pandas(ratings.factorize_segment_ratings(spark, small))
    assert_rmse_near_mean_baseline(predictions)
    cold_start = predictions[
        ~predictions.srch_id.isin(predictions[predictions.split == "train"].srch_id)
    ]
    assert (
        len(cold_start)
        and (cold_start.groupby("segment").predicted_rating.nunique() == 1).all()
    )


def test_hotels_are_segmented_and_inherit_segment_predictions(spark, small, outputs):
    result = to_pandas(ratings.segment_and_recommend(spark, small, outputs.folder))
    clicks = (
        read_table(small, "train_impressions")
        .groupby(["srch_id", "prop_id"])
        .click_bool.sum()
    )
    assert (
        result.set_index(["srch_id", "prop_id"]).click_count.to_dict()
        == clicks.to_dict()
    )
    assert (result.iloc[:, 3:].isna().nunique(axis=1) == 1).all()
    segment_predictions = (
        result.dropna().drop(columns=["prop_id", "click_count"]).drop_duplicates()
    )
    assert not segment_predictions.duplicated(["srch_id", "segment"]).any()
    assert_rmse_near_mean_baseline(segment_predictions)
    test = segment_predictions[segment_predictions.split == "test"]
    assert outputs.read_report("test_errors")["rmse"] == pytest.approx(
        rmse(test.rating, test.predicted_rating)
    )

    hotels, segments = (
        to_pandas(outputs.read(name)).set_index("prop_id").sort_index()
        for name in ("hotel_table", "segments")
    )
    kth_distances = np.sort(pairwise_distances(*[standardize(hotels)] * 2), axis=1)[
        :, 10
    ]
    assert segments.is_noise.mean() == pytest.approx(0.1, abs=0.01)
    assert (segments.is_noise == segments.segment.isna()).all()
    assert (
        kth_distances[segments.is_noise].mean()
        > 1.5 * kth_distances[~segments.is_noise].mean()
    )
    points = standardize(hotels[~segments.is_noise])
    labels = segments.segment.dropna().to_numpy()
    unique_labels = np.unique(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    assert len(unique_labels) >= 250
    assert (
        unique_labels[pairwise_distances(points, centroids).argmin(axis=1)] == labels
    ).mean() > 0.98
