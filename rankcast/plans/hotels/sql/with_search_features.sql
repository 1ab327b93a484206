-- The rows of `results`, each compared with the others of its search.
SELECT
    *,
    price_usd - avg(price_usd) OVER peers AS price_usd_abso_diff,
    prop_location_score1 - avg(prop_location_score1) OVER peers AS prop_location_score1_abso_diff,
    prop_location_score2 - avg(prop_location_score2) OVER peers AS prop_location_score2_abso_diff,
    prop_starrating - avg(prop_starrating) OVER peers AS prop_starrating_abso_diff,
    prop_review_score - avg(prop_review_score) OVER peers AS prop_review_score_abso_diff,
    2 * price_usd_abso_diff / (abs(price_usd) + abs(avg(price_usd) OVER peers) + 1e-4)
        AS price_usd_rela_diff,
    2 * prop_location_score1_abso_diff / (abs(prop_location_score1) + abs(avg(prop_location_score1) OVER peers) + 1e-4)
        AS prop_location_score1_rela_diff,
    2 * prop_location_score2_abso_diff / (abs(prop_location_score2) + abs(avg(prop_location_score2) OVER peers) + 1e-4)
        AS prop_location_score2_rela_diff,
    2 * prop_starrating_abso_diff / (abs(prop_starrating) + abs(avg(prop_starrating) OVER peers) + 1e-4)
        AS prop_starrating_rela_diff,
    2 * prop_review_score_abso_diff / (abs(prop_review_score) + abs(avg(prop_review_score) OVER peers) + 1e-4)
        AS prop_review_score_rela_diff,
    CASE WHEN price_usd IS NOT NULL THEN dense_rank() OVER (peers ORDER BY price_usd DESC) END::INT
        AS price_usd_rank,
    CASE WHEN prop_location_score2 IS NOT NULL
        THEN dense_rank() OVER (peers ORDER BY prop_location_score2 DESC) END::INT
        AS prop_location_score2_rank
FROM results
WINDOW peers AS (PARTITION BY side, srch_id)
