SELECT CASE WHEN booking_bool = 1 THEN 2 ELSE click_bool END AS label, feature, coalesce(value, 0) AS value
FROM train_impressions UNPIVOT INCLUDE NULLS (
    value FOR feature
    IN (COLUMNS(* EXCLUDE (date_time, display_position, click_bool, booking_bool, gross_bookings_usd)))
)
WHERE NOT ends_with(feature, '_id')
