WITH countries AS (
    SELECT prop_country_id, avg(price_usd / srch_length_of_stay) AS price
    FROM ${pooled_impressions}
    WHERE srch_length_of_stay <> 0
    GROUP BY prop_country_id
),
extreme AS (
    SELECT * FROM countries WHERE price > (SELECT avg(price) + stddev_samp(price) FROM countries)
),
remaining AS (
    SELECT * FROM countries ANTI JOIN extreme USING (prop_country_id)
)
SELECT prop_country_id, price AS price_mean_per_country, 1 AS flagged_in_pass FROM extreme
UNION ALL
SELECT *, 2 FROM remaining WHERE price > (SELECT avg(price) + 2 * stddev_samp(price) FROM remaining)
