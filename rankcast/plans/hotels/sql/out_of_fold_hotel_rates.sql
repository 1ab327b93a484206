WITH folded AS (
    SELECT *, ((srch_id % 5 + 5) % 5)::INT AS fold FROM train_impressions
),
totals AS (
    SELECT
        own.srch_id,
        own.prop_id,
        own.fold,
        count(other.srch_id) AS other_rows,
        coalesce(sum(other.click_bool), 0)::BIGINT AS other_clicks,
        coalesce(sum(other.booking_bool), 0)::BIGINT AS other_bookings
    FROM (SELECT DISTINCT srch_id, prop_id, fold FROM folded) AS own
    LEFT JOIN folded AS other ON other.prop_id = own.prop_id AND other.fold <> own.fold
    GROUP BY ALL
)
SELECT
    *,
    (other_clicks + 1e-4) / (other_rows + 1e-4) AS click_prob,
    (other_bookings + 1e-4) / (other_clicks + 1e-4) AS book_prob1,
    (other_bookings + 1e-4) / (other_rows + 1e-4) AS book_prob2
FROM totals
