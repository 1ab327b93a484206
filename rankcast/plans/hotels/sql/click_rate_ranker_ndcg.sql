WITH drawn AS (
    SELECT
        *,
        CASE WHEN booking_bool = 1 THEN 2 ELSE click_bool END AS label,
        ('0x' || md5('42:' || srch_id)[:8])::BIGINT / 2 ** 32 AS draw
    FROM train_impressions
    QUALIFY count(*) OVER (PARTITION BY srch_id) >= 5
),
rates AS (
    SELECT prop_id, (sum(click_bool) + 1e-4) / (count(*) + 1e-4) AS rate FROM drawn WHERE draw < 0.7 GROUP BY prop_id
),
scored AS (
    SELECT *, coalesce(rate, 0) AS score FROM drawn LEFT JOIN rates USING (prop_id) WHERE draw >= 0.79
)
SELECT
    (SELECT count(DISTINCT srch_id) FROM drawn WHERE draw < 0.7) AS train_searches,
    count(*) AS test_searches,
    avg(ndcg_1) AS ndcg_1,
    avg(ndcg_5) AS ndcg_5
FROM ${search_ndcg}
