WITH scored AS (
    SELECT *, -display_position AS score, CASE WHEN booking_bool = 1 THEN 2 ELSE click_bool END AS label
    FROM train_impressions
)
SELECT * FROM ${search_ndcg}
