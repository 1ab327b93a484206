WITH shown AS (
    SELECT *, true AS valid_price FROM ${pooled_impressions}
),
totals AS (
    SELECT
        prop_id,
        coalesce(train_rows, 0) AS train_rows,
        coalesce(click_bool_cnt, 0) AS click_bool_cnt,
        coalesce(booking_bool_cnt, 0) AS booking_bool_cnt,
        srch_query_affinity_score,
        srch_query_affinity_score_median
    FROM ${hotel_statistics}
)
SELECT
    *,
    (click_bool_cnt + 1e-4) / (train_rows + 1e-4) AS click_prob,
    (booking_bool_cnt + 1e-4) / (click_bool_cnt + 1e-4) AS book_prob1,
    (booking_bool_cnt + 1e-4) / (train_rows + 1e-4) AS book_prob2
FROM totals
