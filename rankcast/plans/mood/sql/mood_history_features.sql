SELECT
    person_id,
    log_date,
    mood,
    (count(*) OVER recent)::INT AS history_days,
    last(mood) OVER recent AS previous_mood,
    avg(mood) OVER recent AS average_score,
    stddev_samp(mood) OVER recent AS average_score_std
FROM ${daily_means}
WHERE mood IS NOT NULL
WINDOW recent AS (PARTITION BY person_id ORDER BY log_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
