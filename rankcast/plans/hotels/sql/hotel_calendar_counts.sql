WITH parts AS (
    SELECT
        prop_id, click_bool, month(date_time) AS month, day(date_time) AS day, hour(date_time) AS hour,
        isodow(date_time) - 1 AS dayofweek
    FROM ${pooled_impressions}
)
SELECT
    prop_id, calendar_part, part_value::INT AS part_value,
    count(*) AS hist_srch_id, count(click_bool) AS hist_click_bool
FROM parts UNPIVOT (part_value FOR calendar_part IN (month, day, hour, dayofweek))
GROUP BY ALL
