WITH observations AS ${raw_feature_values}
SELECT *, row_number() OVER (ORDER BY round(mutual_information, 9) DESC, feature)::INT AS feature_rank
FROM ${label_information}
