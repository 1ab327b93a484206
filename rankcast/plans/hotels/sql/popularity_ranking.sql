WITH scored AS (
    SELECT srch_id, prop_id, coalesce(searches, 0) AS popularity
    FROM score_impressions
    LEFT JOIN (SELECT prop_id, count(DISTINCT srch_id) AS searches FROM train_impressions GROUP BY ALL) USING (prop_id)
)
SELECT
    srch_id,
    row_number() OVER (PARTITION BY srch_id ORDER BY popularity DESC, prop_id)::INT AS result_rank,
    prop_id,
    popularity
FROM scored
