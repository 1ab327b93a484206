SELECT
    side,
    srch_id,
    date_time,
    site_id,
    visitor_location_country_id,
    coalesce(visitor_hist_starrating, 0) AS visitor_hist_starrating,
    coalesce(visitor_hist_adr_usd, 0) AS visitor_hist_adr_usd,
    prop_country_id,
    prop_id,
    prop_starrating,
    coalesce(prop_review_score, 0) AS prop_review_score,
    prop_brand_bool,
    prop_location_score1,
    coalesce(prop_location_score2, 0) AS prop_location_score2,
    prop_log_historical_price,
    display_position,
    coalesce(price_usd, 0) AS price_usd,
    promotion_flag,
    srch_destination_id,
    srch_length_of_stay,
    srch_booking_window,
    srch_adults_count,
    srch_children_count,
    srch_room_count,
    srch_saturday_night_bool,
    coalesce(orig_destination_distance, 0) AS orig_destination_distance,
    random_bool,
    coalesce(comp2_rate, 0) AS comp2_rate,
    coalesce(comp2_inv, 0) AS comp2_inv,
    coalesce(comp3_rate, 0) AS comp3_rate,
    coalesce(comp3_inv, 0) AS comp3_inv,
    coalesce(comp5_rate, 0) AS comp5_rate,
    coalesce(comp5_inv, 0) AS comp5_inv,
    coalesce(comp8_rate, 0) AS comp8_rate,
    coalesce(comp8_inv, 0) AS comp8_inv,
    click_bool,
    booking_bool,
    (repaired.visitor_hist_adr_usd IS NOT NULL)::INT AS srch_hist_bool
FROM ${repaired_impressions} AS repaired
WHERE valid_price OR side = 'score'
