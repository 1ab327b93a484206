SELECT
    side,
    column_name,
    count(*) - count(value) AS null_count,
    count(value) AS non_null_count,
    null_count / count(*) AS null_share,
    count(DISTINCT value) + least(null_count, 1) AS distinct_count,
    distinct_count / count(*) AS distinct_share
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${pooled_impressions})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (side))))
WHERE side = 'train' OR column_name NOT IN ('display_position', 'click_bool', 'gross_bookings_usd', 'booking_bool')
GROUP BY side, column_name
