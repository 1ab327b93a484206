WITH searches AS (
    SELECT
        srch_id,
        count(*) AS row_count,
        sum(click_bool)::BIGINT AS click_count,
        sum(booking_bool)::BIGINT AS booking_count,
        max(srch_length_of_stay) AS srch_length_of_stay,
        max(srch_room_count) AS srch_room_count,
        max(srch_adults_count) AS srch_adults_count,
        max(srch_children_count) AS srch_children_count
    FROM train_impressions
    GROUP BY srch_id
)
SELECT
    *,
    CASE WHEN srch_length_of_stay > 0 THEN ln(srch_length_of_stay) END AS log_srch_length_of_stay,
    CASE WHEN srch_room_count > 0 THEN ln(srch_room_count) END AS log_srch_room_count,
    CASE WHEN srch_adults_count > 0 THEN ln(srch_adults_count) END AS log_srch_adults_count,
    CASE WHEN click_count > 0 THEN ln(click_count) END AS log_click_count,
    CASE WHEN srch_children_count >= 0 THEN ln(srch_children_count + 1) END AS log_srch_children_count
FROM searches
