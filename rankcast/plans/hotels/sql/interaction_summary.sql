SELECT
    slice_name,
    count(DISTINCT srch_id) AS searches,
    count(DISTINCT prop_id) AS hotels,
    count(srch_id) AS row_count,
    count(DISTINCT (srch_id, prop_id)) FILTER (srch_id IS NOT NULL) AS pairs,
    1 - pairs / nullif(hotels * (SELECT count(DISTINCT srch_id) FROM train_impressions), 0) AS sparsity
FROM (VALUES ('all'), ('clicked'), ('booked')) AS slices(slice_name)
LEFT JOIN train_impressions
    ON CASE slice_name WHEN 'clicked' THEN click_bool <> 0 WHEN 'booked' THEN booking_bool <> 0 ELSE true END
GROUP BY slice_name
