WITH pieces AS (
    SELECT line_id, raw_line, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS pieces
    FROM sensor_lines
),
lines AS (
    SELECT
        line_id,
        array_to_string(pieces, ',') = raw_line AS whole,
        list_transform(pieces, lambda p: CASE WHEN p[1] = '"' THEN replace(p[2:-2], '""', '"') ELSE p END) AS fields
    FROM pieces
),
checked AS (
    SELECT line_id, CASE
        WHEN fields[2] = 'id' AND fields[3] = 'time' THEN 'header'
        WHEN whole AND len(fields) = 5 AND fields[2] <> '' AND fields[4] <> ''
            AND regexp_full_match(fields[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
            AND try_strptime(fields[3][:19], '%Y-%m-%d %H:%M:%S') IS NOT NULL
            AND (lower(fields[5]) IN ('', 'na', 'nan')
                OR regexp_full_match(fields[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(fields[5] AS DOUBLE))) THEN 'ok'
        ELSE 'rejected'
    END AS status, CASE WHEN status = 'ok' THEN fields END AS f
    FROM lines
)
SELECT
    line_id,
    status,
    f[2] AS person_id,
    f[3]::TIMESTAMP AS logged_at,
    f[3]::TIMESTAMP::DATE AS log_date,
    f[4] AS variable_name,
    nullif(TRY_CAST(f[5] AS DOUBLE), 'nan'::DOUBLE) AS reading
FROM checked
