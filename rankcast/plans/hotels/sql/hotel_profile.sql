WITH shown AS (
    SELECT *, true AS valid_price FROM ${pooled_impressions}
)
SELECT * EXCLUDE (
    booking_bool_cnt, click_bool_cnt, srch_query_affinity_score, srch_query_affinity_score_median, train_rows
)
FROM ${hotel_statistics}
