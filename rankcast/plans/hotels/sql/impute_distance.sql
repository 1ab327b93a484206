WITH paired AS (
    SELECT *, avg(orig_destination_distance) OVER (PARTITION BY visitor_location_country_id, prop_country_id) AS usual
    FROM ${pooled_impressions}
)
SELECT
    side, srch_id, prop_id, visitor_location_country_id, prop_country_id,
    coalesce(paired.orig_destination_distance, usual) AS orig_destination_distance,
    paired.orig_destination_distance IS NULL AND usual IS NOT NULL AS was_filled
FROM paired
