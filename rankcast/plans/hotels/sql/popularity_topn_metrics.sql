WITH clicks AS ${click_holdout_cold_start},
train AS (FROM clicks WHERE split = 'train'),
truth AS (
    SELECT srch_id, list(prop_id) AS relevant FROM clicks WHERE split = 'valid' GROUP BY srch_id
),
offers AS (
    FROM truth, (SELECT prop_id, count(*) AS popularity FROM train GROUP BY prop_id)
),
lists AS (
    SELECT srch_id, list(prop_id ORDER BY popularity DESC, prop_id)[:10] AS listed
    FROM offers ANTI JOIN train USING (srch_id, prop_id)
    GROUP BY srch_id
),
measured AS (
    SELECT *, coalesce(len(list_intersect(listed, relevant)), 0) AS hits FROM truth LEFT JOIN lists USING (srch_id)
)
SELECT
    count(*) AS searches,
    avg((hits > 0)::INT) AS hit_rate,
    avg(coalesce(hits / len(listed), 0)) AS precision_at_10,
    avg(hits / len(relevant)) AS recall_at_10
FROM measured
