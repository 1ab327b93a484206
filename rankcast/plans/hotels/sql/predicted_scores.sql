-- The rows of `gappy` with both scores filled by least squares on its rows with a valid price.
-- Each step regresses on one predictor and removes it from the later ones (Gram-Schmidt).
-- Adding 0 * y restricts an aggregate to the fitting rows.
WITH located_0 AS (
    SELECT
        *,
        prop_location_score1::DOUBLE AS x1,
        price_usd::DOUBLE AS x2,
        CASE WHEN valid_price AND x1 + x2 IS NOT NULL THEN prop_location_score2 END AS y
    FROM gappy
),
located_1 AS (
    SELECT * REPLACE (
        x1 - avg(x1 + 0 * y) OVER () AS x1,
        x2 - avg(x2 + 0 * y) OVER () AS x2
    ), avg(y) OVER () AS fitted
    FROM located_0
),
located_2 AS (
    SELECT * REPLACE (
        fitted + x1 * regr_slope(y, x1) OVER () AS fitted,
        x2 - x1 * regr_slope(x2 + 0 * y, x1) OVER () AS x2
    ) FROM located_1
),
located_3 AS (
    SELECT * REPLACE (
        fitted + x2 * regr_slope(y, x2) OVER () AS fitted
    ) FROM located_2
),
located AS (
    SELECT * EXCLUDE (x1, x2, y, fitted) REPLACE (coalesce(prop_location_score2, fitted) AS prop_location_score2)
    FROM located_3
),
reviewed_0 AS (
    SELECT
        *,
        prop_starrating::DOUBLE AS x1,
        prop_location_score1::DOUBLE AS x2,
        prop_location_score2::DOUBLE AS x3,
        price_usd::DOUBLE AS x4,
        prop_brand_bool::DOUBLE AS x5,
        CASE WHEN valid_price AND x1 + x2 + x3 + x4 + x5 IS NOT NULL THEN prop_review_score END AS y
    FROM located
),
reviewed_1 AS (
    SELECT * REPLACE (
        x1 - avg(x1 + 0 * y) OVER () AS x1,
        x2 - avg(x2 + 0 * y) OVER () AS x2,
        x3 - avg(x3 + 0 * y) OVER () AS x3,
        x4 - avg(x4 + 0 * y) OVER () AS x4,
        x5 - avg(x5 + 0 * y) OVER () AS x5
    ), avg(y) OVER () AS fitted
    FROM reviewed_0
),
reviewed_2 AS (
    SELECT * REPLACE (
        fitted + x1 * regr_slope(y, x1) OVER () AS fitted,
        x2 - x1 * regr_slope(x2 + 0 * y, x1) OVER () AS x2,
        x3 - x1 * regr_slope(x3 + 0 * y, x1) OVER () AS x3,
        x4 - x1 * regr_slope(x4 + 0 * y, x1) OVER () AS x4,
        x5 - x1 * regr_slope(x5 + 0 * y, x1) OVER () AS x5
    ) FROM reviewed_1
),
reviewed_3 AS (
    SELECT * REPLACE (
        fitted + x2 * regr_slope(y, x2) OVER () AS fitted,
        x3 - x2 * regr_slope(x3 + 0 * y, x2) OVER () AS x3,
        x4 - x2 * regr_slope(x4 + 0 * y, x2) OVER () AS x4,
        x5 - x2 * regr_slope(x5 + 0 * y, x2) OVER () AS x5
    ) FROM reviewed_2
),
reviewed_4 AS (
    SELECT * REPLACE (
        fitted + x3 * regr_slope(y, x3) OVER () AS fitted,
        x4 - x3 * regr_slope(x4 + 0 * y, x3) OVER () AS x4,
        x5 - x3 * regr_slope(x5 + 0 * y, x3) OVER () AS x5
    ) FROM reviewed_3
),
reviewed_5 AS (
    SELECT * REPLACE (
        fitted + x4 * regr_slope(y, x4) OVER () AS fitted,
        x5 - x4 * regr_slope(x5 + 0 * y, x4) OVER () AS x5
    ) FROM reviewed_4
),
reviewed_6 AS (
    SELECT * REPLACE (
        fitted + x5 * regr_slope(y, x5) OVER () AS fitted
    ) FROM reviewed_5
),
reviewed AS (
    SELECT * EXCLUDE (x1, x2, x3, x4, x5, y, fitted) REPLACE (coalesce(prop_review_score, fitted) AS prop_review_score)
    FROM reviewed_6
)
SELECT * FROM reviewed
