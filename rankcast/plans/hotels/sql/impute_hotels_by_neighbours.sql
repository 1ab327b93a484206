WITH shown AS (
    SELECT *, true AS valid_price FROM ${pooled_impressions}
),
hotels AS (
    SELECT *, list_count([
        position_mean, position_std, position_median, srch_query_affinity_score, srch_query_affinity_score_median
    ]) AS observed
    FROM ${hotel_statistics}
)
SELECT
    prop_id, position_mean, position_std, position_median, srch_query_affinity_score,
    srch_query_affinity_score_median,
    (list_count([
        position_mean, position_std, position_median, srch_query_affinity_score, srch_query_affinity_score_median
    ]) - observed)::INT AS filled_values
FROM ${borrowed_hotel_values}
