-- Each search of `scored`, ranked by descending score.
WITH ranked AS (
    SELECT
        srch_id,
        2 ** label - 1 AS gain,
        row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, prop_id, label) AS place,
        row_number() OVER (PARTITION BY srch_id ORDER BY label DESC) AS ideal
    FROM scored
)
SELECT
    srch_id,
    count(*) AS row_count,
    coalesce(
        sum(gain / log2(place + 1)) FILTER (place <= 1) / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 1), 0), 0
    ) AS ndcg_1,
    coalesce(
        sum(gain / log2(place + 1)) FILTER (place <= 5) / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 5), 0), 0
    ) AS ndcg_5
FROM ranked
GROUP BY srch_id
