WITH shown AS ${repaired_impressions},
hotels AS ${hotel_statistics},
complete AS (
    SELECT coalesce(COLUMNS(*), 0) FROM ${borrowed_hotel_values}
)
SELECT
    * EXCLUDE (train_rows),
    (click_bool_cnt + 1e-4) / (train_rows + 1e-4) AS click_prob,
    (booking_bool_cnt + 1e-4) / (click_bool_cnt + 1e-4) AS book_prob1,
    (booking_bool_cnt + 1e-4) / (train_rows + 1e-4) AS book_prob2
FROM complete
