-- Per-hotel statistics of the rows of `shown` with a valid price; positions use all its rows.
WITH profile AS (
    SELECT
        prop_id,
        count(*) AS srch_count,
        sum(promotion_flag)::BIGINT AS promotion_flag_cnt,
        sum(random_bool)::BIGINT AS random_bool_cnt,
        coalesce(avg(price_usd), 0) AS agg_price_usd_mean,
        coalesce(stddev_samp(price_usd), 0) AS agg_price_usd_std,
        coalesce(median(price_usd), 0) AS agg_price_usd_median,
        coalesce(avg(prop_location_score1), 0) AS agg_prop_location_score1_mean,
        coalesce(stddev_samp(prop_location_score1), 0) AS agg_prop_location_score1_std,
        coalesce(median(prop_location_score1), 0) AS agg_prop_location_score1_median,
        coalesce(avg(prop_location_score2), 0) AS agg_prop_location_score2_mean,
        coalesce(stddev_samp(prop_location_score2), 0) AS agg_prop_location_score2_std,
        coalesce(median(prop_location_score2), 0) AS agg_prop_location_score2_median,
        coalesce(avg(prop_starrating), 0) AS agg_prop_starrating_mean,
        coalesce(stddev_samp(prop_starrating), 0) AS agg_prop_starrating_std,
        coalesce(median(prop_starrating), 0) AS agg_prop_starrating_median,
        coalesce(avg(prop_review_score), 0) AS agg_prop_review_score_mean,
        coalesce(stddev_samp(prop_review_score), 0) AS agg_prop_review_score_std,
        coalesce(median(prop_review_score), 0) AS agg_prop_review_score_median
    FROM shown
    WHERE valid_price
    GROUP BY prop_id
),
positions AS (
    SELECT
        prop_id,
        avg(display_position) AS position_mean,
        coalesce(stddev_samp(display_position), 0) AS position_std,
        median(display_position) AS position_median
    FROM shown
    WHERE side = 'train' AND random_bool = 0
    GROUP BY prop_id
),
outcomes AS (
    SELECT
        prop_id,
        sum(booking_bool)::BIGINT AS booking_bool_cnt,
        sum(click_bool)::BIGINT AS click_bool_cnt,
        avg(srch_query_affinity_score) AS srch_query_affinity_score,
        median(srch_query_affinity_score) AS srch_query_affinity_score_median,
        count(*) AS train_rows
    FROM shown
    WHERE side = 'train' AND valid_price
    GROUP BY prop_id
)
SELECT * FROM profile LEFT JOIN positions USING (prop_id) LEFT JOIN outcomes USING (prop_id)
