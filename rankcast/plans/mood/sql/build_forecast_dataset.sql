WITH cells AS (
    SELECT
        *,
        avg(value) OVER own AS mean,
        stddev_pop(value) OVER own AS std,
        coalesce(CASE WHEN std >= 1e-9 THEN (value - mean) / std END, 0) AS scaled
    FROM (SELECT * FROM ${clean_daily_panel} WHERE mood IS NOT NULL)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (person_id, log_date))))
    WINDOW own AS (PARTITION BY person_id, name)
),
days AS (
    SELECT
        person_id,
        log_date,
        list(scaled ORDER BY name) AS day,
        max(scaled) FILTER (name = 'mood') AS target,
        max(mean) FILTER (name = 'mood') AS mood_mean,
        max(std) FILTER (name = 'mood') AS mood_std
    FROM cells
    GROUP BY person_id, log_date
)
SELECT
    person_id,
    log_date AS target_date,
    list(day) OVER (person ORDER BY log_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS history,
    target,
    mood_mean,
    mood_std,
    CASE
        WHEN row_number() OVER (person ORDER BY log_date) - 5 <= 9 * (count(*) OVER person - 5) // 10 THEN 'train'
        ELSE 'test'
    END AS split
FROM days
WINDOW person AS (PARTITION BY person_id)
QUALIFY len(history) = 5
