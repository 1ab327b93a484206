-- The rows of `impressions` with the features that need only the row itself.
SELECT
    *,
    floor(epoch(date_time))::BIGINT AS date_time_unix,
    month(date_time)::INT AS month,
    day(date_time)::INT AS day,
    hour(date_time)::INT AS hour,
    isodow(date_time)::INT - 1 AS dayofweek,
    exp(prop_log_historical_price) - price_usd AS ump,
    coalesce(visitor_hist_adr_usd, 0) - price_usd AS price_diff,
    coalesce(visitor_hist_starrating, 0) - prop_starrating AS starrating_diff,
    price_usd * srch_room_count AS total_fee,
    srch_adults_count + srch_children_count AS total_people,
    coalesce(total_fee / nullif(total_people, 0), 0) AS per_fee,
    coalesce(srch_room_count / nullif(total_people, 0), 0) AS people_per_room,
    (srch_room_count::BIGINT + 1) * srch_booking_window AS count_window,
    coalesce((coalesce(prop_location_score2, 0) + 1e-4) / nullif(prop_location_score1 + 1e-4, 0), 0) AS score1d2,
    coalesce(comp2_rate, 0) + coalesce(comp3_rate, 0) + coalesce(comp5_rate, 0) + coalesce(comp8_rate, 0) AS comp_rate,
    coalesce(comp2_inv, 0) + coalesce(comp3_inv, 0) + coalesce(comp5_inv, 0) + coalesce(comp8_inv, 0) AS comp_inv
FROM impressions
