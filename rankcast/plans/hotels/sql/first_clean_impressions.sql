WITH filled AS (
    SELECT * REPLACE (
        epoch(date_time) AS date_time,
        coalesce(visitor_hist_adr_usd, 0) AS visitor_hist_adr_usd,
        coalesce(visitor_hist_starrating, 0) AS visitor_hist_starrating
    ), (pooled.visitor_hist_adr_usd IS NOT NULL)::INT AS srch_hist_bool
    FROM ${pooled_impressions} AS pooled
),
counted AS (
    SELECT
        side,
        column_name,
        count(*) AS row_count,
        count(*) - count(value) AS null_count,
        null_count / row_count AS null_share,
        CASE WHEN column_name <> 'date_time' THEN count(*) FILTER (value = 0) END AS zero_count
    FROM filled UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (side))))
    WHERE side = 'train' OR column_name NOT IN ('display_position', 'click_bool', 'gross_bookings_usd', 'booking_bool')
    GROUP BY side, column_name
)
SELECT counted.*, train.null_share < 0.7 OR column_name = 'srch_query_affinity_score' AS kept
FROM counted JOIN counted AS train USING (column_name)
WHERE train.side = 'train'
