WITH forecasts AS (
    SELECT mood, mood - previous_mood AS miss, CASE
        WHEN row_number() OVER (person ORDER BY log_date) <= 9 * count(*) OVER person // 10 THEN 'train' ELSE 'test'
    END AS split
    FROM ${mood_history_features}
    WHERE previous_mood IS NOT NULL
    WINDOW person AS (PARTITION BY person_id)
)
SELECT
    split,
    count(*) AS forecasts,
    avg(miss * miss) AS mse,
    sqrt(mse) AS rmse,
    avg(abs(miss)) AS mae,
    CASE WHEN min(mood) < max(mood) THEN 1 - mse / var_pop(mood) END AS r2
FROM forecasts
GROUP BY split
