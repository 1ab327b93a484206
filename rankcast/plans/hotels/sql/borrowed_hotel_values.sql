-- The rows of `hotels`, with positions and affinities filled from the five nearest hotels that have them.
WITH cells AS (
    SELECT prop_id, name, value, coalesce(
        (value - min(value) OVER named) / nullif(max(value) OVER named - min(value) OVER named, 0), 0
    ) AS scaled
    FROM hotels UNPIVOT (value FOR name IN (
        srch_count, promotion_flag_cnt, random_bool_cnt, agg_price_usd_mean, agg_prop_review_score_mean,
        agg_prop_location_score1_mean, agg_prop_location_score2_mean, agg_price_usd_std,
        agg_prop_location_score2_std, click_bool_cnt, booking_bool_cnt, position_mean, position_std,
        position_median, srch_query_affinity_score, srch_query_affinity_score_median
    ))
    WINDOW named AS (PARTITION BY name)
),
distances AS (
    SELECT own.prop_id, other.prop_id AS donor, round(sqrt(16 * avg((own.scaled - other.scaled) ** 2)), 12) AS distance
    FROM cells AS own JOIN cells AS other USING (name)
    GROUP BY ALL
),
offers AS (
    SELECT distances.prop_id, name, value
    FROM distances JOIN cells ON cells.prop_id = donor
    WHERE name LIKE 'position%' OR name LIKE '%affinity%'
    QUALIFY row_number() OVER (PARTITION BY distances.prop_id, name ORDER BY distance, donor) <= 5
),
fills AS (
    SELECT prop_id, map(list(name), list(value)) AS fill
    FROM (SELECT prop_id, name, avg(value) AS value FROM offers GROUP BY ALL)
    GROUP BY prop_id
)
SELECT hotels.* REPLACE (
    coalesce(position_mean, fill['position_mean']) AS position_mean,
    coalesce(position_std, fill['position_std']) AS position_std,
    coalesce(position_median, fill['position_median']) AS position_median,
    coalesce(srch_query_affinity_score, fill['srch_query_affinity_score']) AS srch_query_affinity_score,
    coalesce(srch_query_affinity_score_median, fill['srch_query_affinity_score_median'])
        AS srch_query_affinity_score_median
)
FROM hotels LEFT JOIN fills USING (prop_id)
