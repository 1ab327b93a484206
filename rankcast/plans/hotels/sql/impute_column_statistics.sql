SELECT
    side,
    srch_id,
    prop_id,
    coalesce(prop_review_score, (SELECT median(prop_review_score) FROM train_impressions))
        AS prop_review_score_by_median,
    coalesce(prop_review_score, (SELECT avg(prop_review_score) FROM train_impressions))
        AS prop_review_score_by_mean,
    coalesce(prop_review_score, 0) AS prop_review_score_by_zero,
    coalesce(prop_location_score2, (SELECT median(prop_location_score2) FROM train_impressions))
        AS prop_location_score2_by_median,
    coalesce(prop_location_score2, (SELECT avg(prop_location_score2) FROM train_impressions))
        AS prop_location_score2_by_mean,
    coalesce(prop_location_score2, 0) AS prop_location_score2_by_zero,
    coalesce(orig_destination_distance, (SELECT median(orig_destination_distance) FROM train_impressions))
        AS orig_destination_distance_by_median,
    coalesce(orig_destination_distance, (SELECT avg(orig_destination_distance) FROM train_impressions))
        AS orig_destination_distance_by_mean,
    coalesce(orig_destination_distance, 0) AS orig_destination_distance_by_zero
FROM ${pooled_impressions}
