SELECT
    column_name,
    column_value,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, column_value) AS count_rank
FROM sensor_log UNPIVOT (column_value FOR column_name IN (variable_name, person_id))
GROUP BY column_name, column_value
