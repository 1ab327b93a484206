WITH texts AS (
    SELECT
        person_id,
        logged_at::VARCHAR AS logged_at,
        variable_name,
        CASE WHEN reading = 0 THEN '0' ELSE reading::VARCHAR END AS reading
    FROM ${readings}
)
SELECT
    column_name,
    count(*) - count(value) AS null_count,
    count(value) AS non_null_count,
    null_count / count(*) AS null_share,
    count(DISTINCT value) + least(null_count, 1) AS distinct_count,
    distinct_count / count(*) AS distinct_share,
    (SELECT count(*) FROM texts WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
