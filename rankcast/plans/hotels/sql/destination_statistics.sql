SELECT
    srch_destination_id,
    count(*) AS srch_destination_id_cnt,
    coalesce(avg(price_usd), 0) AS price_usd_mean_dest,
    coalesce(stddev_samp(price_usd), 0) AS price_usd_std_dest,
    coalesce(median(price_usd), 0) AS price_usd_median_dest,
    coalesce(avg(prop_location_score1), 0) AS prop_location_score1_mean_dest,
    coalesce(stddev_samp(prop_location_score1), 0) AS prop_location_score1_std_dest,
    coalesce(median(prop_location_score1), 0) AS prop_location_score1_median_dest,
    coalesce(avg(prop_location_score2), 0) AS prop_location_score2_mean_dest,
    coalesce(stddev_samp(prop_location_score2), 0) AS prop_location_score2_std_dest,
    coalesce(median(prop_location_score2), 0) AS prop_location_score2_median_dest,
    coalesce(avg(prop_starrating), 0) AS prop_starrating_mean_dest,
    coalesce(stddev_samp(prop_starrating), 0) AS prop_starrating_std_dest,
    coalesce(median(prop_starrating), 0) AS prop_starrating_median_dest,
    coalesce(avg(prop_review_score), 0) AS prop_review_score_mean_dest,
    coalesce(stddev_samp(prop_review_score), 0) AS prop_review_score_std_dest,
    coalesce(median(prop_review_score), 0) AS prop_review_score_median_dest
FROM ${pooled_impressions}
GROUP BY srch_destination_id
