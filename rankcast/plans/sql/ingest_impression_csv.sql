WITH layout(place, kind, required) AS (
    VALUES
        (2, 'BIGINT', true), (3, 'TIMESTAMP', true), (4, 'BIGINT', true), (5, 'BIGINT', true), (6, 'DOUBLE', false),
        (7, 'DOUBLE', false), (8, 'BIGINT', true), (9, 'BIGINT', true), (10, 'INT', true), (11, 'DOUBLE', false),
        (12, 'INT', true), (13, 'DOUBLE', true), (14, 'DOUBLE', false), (15, 'DOUBLE', true), (16, 'INT', true),
        (17, 'DOUBLE', true), (18, 'INT', true), (19, 'BIGINT', true), (20, 'INT', true), (21, 'INT', true),
        (22, 'INT', true), (23, 'INT', true), (24, 'INT', true), (25, 'INT', true), (26, 'DOUBLE', false),
        (27, 'DOUBLE', false), (28, 'INT', true), (29, 'INT', false), (30, 'INT', false), (31, 'INT', false),
        (32, 'INT', false), (33, 'INT', false), (34, 'INT', false), (35, 'INT', false), (36, 'INT', false),
        (37, 'INT', false), (38, 'INT', false), (39, 'INT', false), (40, 'INT', false), (41, 'INT', false),
        (42, 'INT', false), (43, 'INT', false), (44, 'INT', false), (45, 'INT', true), (46, 'DOUBLE', false),
        (47, 'INT', true)
),
lines AS (
    SELECT line_id, raw_line, string_split(raw_line, ',') AS fields FROM impression_lines
),
checked AS (
    SELECT line_id, CASE
        WHEN starts_with(raw_line, ',srch_id,') THEN 'header'
        WHEN len(fields) = 47 AND bool_and(CASE
            WHEN fields[place] IN ('', 'NULL') THEN NOT required
            WHEN kind = 'DOUBLE' THEN regexp_full_match(fields[place], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND coalesce(isfinite(TRY_CAST(fields[place] AS DOUBLE)), false)
            WHEN kind = 'TIMESTAMP' THEN regexp_full_match(fields[place], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND try_strptime(fields[place], '%Y-%m-%d %H:%M:%S') IS NOT NULL
            WHEN NOT regexp_full_match(fields[place], '-?\d+') THEN false
            WHEN kind = 'INT' THEN TRY_CAST(fields[place] AS INT) IS NOT NULL
            ELSE TRY_CAST(fields[place] AS BIGINT) IS NOT NULL
        END) THEN 'ok'
        ELSE 'rejected'
    END AS status, CASE WHEN status = 'ok' THEN fields END AS f
    FROM lines, layout
    GROUP BY line_id, raw_line, fields
)
SELECT
    line_id,
    status,
    TRY_CAST(f[2] AS BIGINT) AS srch_id,
    TRY_CAST(f[3] AS TIMESTAMP) AS date_time,
    TRY_CAST(f[4] AS BIGINT) AS site_id,
    TRY_CAST(f[5] AS BIGINT) AS visitor_location_country_id,
    TRY_CAST(f[6] AS DOUBLE) AS visitor_hist_starrating,
    TRY_CAST(f[7] AS DOUBLE) AS visitor_hist_adr_usd,
    TRY_CAST(f[8] AS BIGINT) AS prop_country_id,
    TRY_CAST(f[9] AS BIGINT) AS prop_id,
    TRY_CAST(f[10] AS INT) AS prop_starrating,
    TRY_CAST(f[11] AS DOUBLE) AS prop_review_score,
    TRY_CAST(f[12] AS INT) AS prop_brand_bool,
    TRY_CAST(f[13] AS DOUBLE) AS prop_location_score1,
    TRY_CAST(f[14] AS DOUBLE) AS prop_location_score2,
    TRY_CAST(f[15] AS DOUBLE) AS prop_log_historical_price,
    TRY_CAST(f[16] AS INT) AS display_position,
    TRY_CAST(f[17] AS DOUBLE) AS price_usd,
    TRY_CAST(f[18] AS INT) AS promotion_flag,
    TRY_CAST(f[19] AS BIGINT) AS srch_destination_id,
    TRY_CAST(f[20] AS INT) AS srch_length_of_stay,
    TRY_CAST(f[21] AS INT) AS srch_booking_window,
    TRY_CAST(f[22] AS INT) AS srch_adults_count,
    TRY_CAST(f[23] AS INT) AS srch_children_count,
    TRY_CAST(f[24] AS INT) AS srch_room_count,
    TRY_CAST(f[25] AS INT) AS srch_saturday_night_bool,
    TRY_CAST(f[26] AS DOUBLE) AS srch_query_affinity_score,
    TRY_CAST(f[27] AS DOUBLE) AS orig_destination_distance,
    TRY_CAST(f[28] AS INT) AS random_bool,
    TRY_CAST(f[29] AS INT) AS comp1_rate,
    TRY_CAST(f[30] AS INT) AS comp1_inv,
    TRY_CAST(f[31] AS INT) AS comp2_rate,
    TRY_CAST(f[32] AS INT) AS comp2_inv,
    TRY_CAST(f[33] AS INT) AS comp3_rate,
    TRY_CAST(f[34] AS INT) AS comp3_inv,
    TRY_CAST(f[35] AS INT) AS comp4_rate,
    TRY_CAST(f[36] AS INT) AS comp4_inv,
    TRY_CAST(f[37] AS INT) AS comp5_rate,
    TRY_CAST(f[38] AS INT) AS comp5_inv,
    TRY_CAST(f[39] AS INT) AS comp6_rate,
    TRY_CAST(f[40] AS INT) AS comp6_inv,
    TRY_CAST(f[41] AS INT) AS comp7_rate,
    TRY_CAST(f[42] AS INT) AS comp7_inv,
    TRY_CAST(f[43] AS INT) AS comp8_rate,
    TRY_CAST(f[44] AS INT) AS comp8_inv,
    TRY_CAST(f[45] AS INT) AS click_bool,
    TRY_CAST(f[46] AS DOUBLE) AS gross_bookings_usd,
    TRY_CAST(f[47] AS INT) AS booking_bool
FROM checked
