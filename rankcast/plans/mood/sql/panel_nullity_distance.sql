WITH days AS (
    SELECT list(DISTINCT variable_name) AS present
    FROM ${readings}
    WHERE reading IS NOT NULL
    GROUP BY person_id, logged_at::DATE
),
pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b
    FROM ${known_variables} AS a JOIN ${known_variables} AS b ON a.name < b.name
)
SELECT
    variable_a,
    variable_b,
    count(*) FILTER (list_contains(present, variable_a) <> list_contains(present, variable_b)) AS differing_days,
    sqrt(differing_days) AS distance
FROM pairs LEFT JOIN days ON true
GROUP BY variable_a, variable_b
