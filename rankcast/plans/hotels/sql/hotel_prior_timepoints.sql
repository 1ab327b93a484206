SELECT *, row_number() OVER (PARTITION BY prop_id ORDER BY date_time_unix) - 1 AS srch_hist_timepoint
FROM (SELECT DISTINCT prop_id, floor(epoch(date_time))::BIGINT AS date_time_unix FROM ${pooled_impressions})
