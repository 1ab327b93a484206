WITH results AS (SELECT 'train' AS side, * FROM train_impressions)
SELECT
    srch_id, prop_id, display_position, price_usd_abso_diff, prop_location_score1_abso_diff,
    prop_location_score2_abso_diff, prop_starrating_abso_diff, prop_review_score_abso_diff, price_usd_rela_diff,
    prop_location_score1_rela_diff, prop_location_score2_rela_diff, prop_starrating_rela_diff,
    prop_review_score_rela_diff, price_usd_rank, prop_location_score2_rank
FROM ${with_search_features}
