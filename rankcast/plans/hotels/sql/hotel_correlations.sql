WITH hotels AS (
    SELECT
        prop_id,
        count(*) AS srch_count,
        sum(promotion_flag) AS promotion_flag,
        sum(random_bool) AS random_bool,
        sum(click_bool) AS click_bool,
        sum(booking_bool) AS booking_bool,
        avg(srch_query_affinity_score) AS srch_query_affinity_score,
        avg(price_usd) AS price_usd,
        avg(prop_location_score1) AS prop_location_score1,
        avg(prop_location_score2) AS prop_location_score2,
        avg(prop_starrating) AS prop_starrating,
        avg(prop_review_score) AS prop_review_score,
        avg(display_position) FILTER (random_bool = 0) AS display_position
    FROM train_impressions
    GROUP BY prop_id
),
cells AS (
    FROM hotels UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (prop_id))))
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(a.value + b.value) AS hotels,
    nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b ON a.prop_id = b.prop_id AND a.name < b.name
GROUP BY ALL
