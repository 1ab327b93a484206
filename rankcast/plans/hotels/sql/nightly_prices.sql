WITH marked AS (
    SELECT *, prop_country_id IN (SELECT prop_country_id FROM ${price_outlier_countries}) AS converted
    FROM ${pooled_impressions}
),
priced AS (
    SELECT
        * REPLACE (CASE WHEN converted THEN price_usd / nullif(srch_length_of_stay, 0) ELSE price_usd END AS price_usd),
        price_usd AS raw_price_usd
    FROM marked
)
SELECT *, price_usd IS NULL OR (price_usd <> 0 AND price_usd <= 100000) AS valid_price FROM priced
