SELECT
    srch_id,
    prop_id,
    dense_rank() OVER (ORDER BY srch_id) - 1 AS search_index,
    dense_rank() OVER (ORDER BY prop_id) - 1 AS hotel_index,
    count(*) AS interactions,
    log2(interactions + 1) AS weight
FROM train_impressions
WHERE click_bool <> 0
GROUP BY srch_id, prop_id
