WITH earlier AS (
    SELECT *, row_number() OVER (PARTITION BY prop_id ORDER BY date_time_unix) - 1 AS previous_timepoint
    FROM (SELECT DISTINCT prop_id, floor(epoch(date_time))::BIGINT AS date_time_unix FROM train_impressions)
)
SELECT *, CASE
    WHEN previous_timepoint IS NULL THEN 'inserted'
    WHEN previous_timepoint <> srch_hist_timepoint THEN 'updated'
    ELSE 'unchanged'
END AS merge_action
FROM ${hotel_prior_timepoints} LEFT JOIN earlier USING (prop_id, date_time_unix)
