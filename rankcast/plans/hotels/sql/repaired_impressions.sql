WITH gappy AS (
    SELECT * REPLACE (coalesce(
        orig_destination_distance,
        avg(orig_destination_distance) FILTER (valid_price)
            OVER (PARTITION BY visitor_location_country_id, prop_country_id)
    ) AS orig_destination_distance)
    FROM ${nightly_prices}
)
SELECT * FROM ${predicted_scores}
