SELECT
    prop_id,
    count(DISTINCT srch_id) AS cnt_users,
    cnt_users / (SELECT count(DISTINCT srch_id) FROM train_impressions) AS pct_users,
    row_number() OVER (ORDER BY cnt_users DESC, prop_id) AS reach_rank
FROM train_impressions
GROUP BY prop_id
