WITH degrees AS ${degrees},
tops AS (
    SELECT degree_kind, round(CASE degree_kind
        WHEN 'hotels_per_search' THEN quantile_cont(value, 0.99) ELSE quantile_cont(value, 0.9)
    END, 6) AS top
    FROM degrees
    GROUP BY degree_kind
)
SELECT
    degree_kind,
    bin::INT AS bin_no,
    1 + bin * (top - 1) / 20 AS lower_edge,
    1 + (bin + 1) * (top - 1) / 20 AS upper_edge,
    count(*) FILTER (bin = CASE WHEN value = top THEN 19 WHEN value < top THEN floor(20 * (value - 1) / (top - 1)) END)
        AS degree_count
FROM degrees JOIN tops USING (degree_kind), range(20) AS bins(bin)
GROUP BY degree_kind, bin, top
