SELECT
    degree_kind,
    count(*) AS degree_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.05) AS p05,
    quantile_cont(value, 0.1) AS p10,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.9) AS p90,
    quantile_cont(value, 0.95) AS p95,
    max(value) AS max_value
FROM ${degrees}
GROUP BY degree_kind
