SELECT
    prop_country_id,
    coalesce(avg(price_usd), 0) AS price_usd_mean_ctry,
    coalesce(stddev_samp(price_usd), 0) AS price_usd_std_ctry,
    coalesce(median(price_usd), 0) AS price_usd_median_ctry,
    coalesce(avg(prop_location_score1), 0) AS prop_location_score1_mean_ctry,
    coalesce(stddev_samp(prop_location_score1), 0) AS prop_location_score1_std_ctry,
    coalesce(median(prop_location_score1), 0) AS prop_location_score1_median_ctry,
    coalesce(avg(prop_location_score2), 0) AS prop_location_score2_mean_ctry,
    coalesce(stddev_samp(prop_location_score2), 0) AS prop_location_score2_std_ctry,
    coalesce(median(prop_location_score2), 0) AS prop_location_score2_median_ctry,
    coalesce(avg(prop_starrating), 0) AS prop_starrating_mean_ctry,
    coalesce(stddev_samp(prop_starrating), 0) AS prop_starrating_std_ctry,
    coalesce(median(prop_starrating), 0) AS prop_starrating_median_ctry,
    coalesce(avg(prop_review_score), 0) AS prop_review_score_mean_ctry,
    coalesce(stddev_samp(prop_review_score), 0) AS prop_review_score_std_ctry,
    coalesce(median(prop_review_score), 0) AS prop_review_score_median_ctry
FROM ${pooled_impressions}
GROUP BY prop_country_id
