WITH gappy AS (
    SELECT
        *,
        price_usd <> 0 AND price_usd <= 100000 AS valid_price,
        prop_location_score2 IS NULL AS no_location,
        prop_review_score IS NULL AS no_review
    FROM ${pooled_impressions}
)
SELECT
    side, srch_id, prop_id, prop_location_score2, prop_review_score,
    no_location AND prop_location_score2 IS NOT NULL AS location_filled,
    no_review AND prop_review_score IS NOT NULL AS review_filled
FROM ${predicted_scores}
