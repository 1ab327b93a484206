SELECT
    person_id,
    logged_at::DATE AS log_date,
    variable_name,
    count(*) AS row_count,
    count(reading) AS reading_count,
    avg(reading) AS mean_reading
FROM ${readings}
GROUP BY ALL
