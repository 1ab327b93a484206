WITH observations AS ${raw_feature_values}
SELECT *, row_number() OVER (ORDER BY round(abs_correlation, 9) DESC NULLS LAST, feature)::INT AS feature_rank
FROM ${label_correlation}
