WITH hotels AS (
    SELECT
        prop_id, count(*) AS shown, sum(click_bool) AS clicks, sum(booking_bool) AS bookings,
        avg(srch_query_affinity_score) AS affinity
    FROM train_impressions
    GROUP BY ALL
),
countries AS (
    SELECT prop_country_id, avg(price_usd) AS country_price FROM train_impressions GROUP BY ALL
),
destinations AS (
    SELECT srch_destination_id, count(*) AS searched, avg(price_usd) AS local_price FROM train_impressions GROUP BY ALL
),
sites AS (
    SELECT visitor_location_country_id, site_id, 1 AS usual
    FROM train_impressions
    GROUP BY visitor_location_country_id, site_id
    QUALIFY row_number() OVER (PARTITION BY visitor_location_country_id ORDER BY count(*) DESC, site_id) = 1
)
SELECT
    srch_id,
    prop_id,
    coalesce(shown, 0) AS srch_count,
    coalesce(clicks, 0)::BIGINT AS click_bool_cnt,
    coalesce(bookings, 0)::BIGINT AS booking_bool_cnt,
    coalesce(prop_location_score2 * affinity, 0) AS score2ma,
    coalesce(country_price - price_usd, 0) AS country_price_diff,
    coalesce(searched, 0) AS srch_destination_id_cnt,
    coalesce(local_price, 0) AS price_usd_mean_dest,
    coalesce(usual, 0) AS site_country_common_bool,
    CASE WHEN click_hist >= 0 THEN ln(click_hist + 1) ELSE 0 END AS log_click_hist,
    CASE WHEN booking_hist >= 0 THEN ln(booking_hist + 1) ELSE 0 END AS log_booking_hist,
    shown IS NOT NULL AS hotel_matched,
    searched IS NOT NULL AS destination_matched
FROM score_impressions
LEFT JOIN hotels USING (prop_id)
LEFT JOIN hotel_popularity USING (prop_id)
LEFT JOIN countries USING (prop_country_id)
LEFT JOIN destinations USING (srch_destination_id)
LEFT JOIN sites USING (visitor_location_country_id, site_id)
