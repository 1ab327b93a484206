SELECT *
FROM (SELECT DISTINCT person_id FROM sensor_log)
CROSS JOIN (SELECT DISTINCT logged_at::DATE AS log_date FROM sensor_log)
LEFT JOIN ${daily_means} USING (person_id, log_date)
