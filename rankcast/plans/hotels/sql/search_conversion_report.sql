WITH searches AS (
    SELECT sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings
    FROM train_impressions
    GROUP BY srch_id
)
SELECT
    count(*) AS searches,
    100 * count(*) FILTER (clicks > 0) / count(*) AS clicked_pct,
    100 * count(*) FILTER (bookings > 0) / count(*) AS booked_pct,
    avg(clicks) AS mean_clicks,
    max(clicks) AS max_clicks,
    avg(bookings) AS mean_bookings,
    max(bookings) AS max_bookings,
    (SELECT coalesce(sum(gross_bookings_usd), 0) FROM train_impressions) AS revenue_usd,
    (SELECT count(*) FROM train_impressions WHERE gross_bookings_usd IS NULL) AS null_revenue_rows,
    (SELECT count(*) FROM train_impressions WHERE booking_bool = 0) AS unbooked_rows
FROM searches
