WITH impressions AS (FROM train_impressions)
SELECT
    srch_id, prop_id, date_time_unix, month, day, hour, dayofweek, ump, price_diff, starrating_diff, total_fee,
    total_people, per_fee, people_per_room, count_window, score1d2, comp_rate, comp_inv
FROM ${with_row_features}
