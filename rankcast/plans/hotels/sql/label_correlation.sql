-- Each feature of `observations` against the label.
SELECT
    feature,
    var_pop(value) AS feature_variance,
    min(value) < max(value) AS varies,
    CASE WHEN varies AND min(label) < max(label) THEN abs(corr(value, label)) END AS abs_correlation
FROM observations
GROUP BY feature
