SELECT srch_id, prop_id, display_position, click_bool, booking_bool, count(*) OVER (PARTITION BY prop_id) AS srch_count
FROM ${pooled_impressions}
QUALIFY side = 'train' AND (srch_count > 4.75 OR click_bool = 1)
