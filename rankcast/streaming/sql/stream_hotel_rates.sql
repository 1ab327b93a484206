SELECT
    prop_id,
    count(*) AS train_rows,
    sum(click_bool)::BIGINT AS click_bool_cnt,
    sum(booking_bool)::BIGINT AS booking_bool_cnt,
    max(date_time) AS last_shown,
    (click_bool_cnt + 1e-4) / (train_rows + 1e-4) AS click_prob,
    (booking_bool_cnt + 1e-4) / (click_bool_cnt + 1e-4) AS book_prob1,
    (booking_bool_cnt + 1e-4) / (train_rows + 1e-4) AS book_prob2
FROM train_impressions
GROUP BY prop_id
