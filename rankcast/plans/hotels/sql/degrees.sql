SELECT 'hotels_per_search' AS degree_kind, count(DISTINCT prop_id)::DOUBLE AS value
FROM train_impressions
GROUP BY srch_id
UNION ALL
SELECT 'searches_per_hotel', count(DISTINCT srch_id) FROM train_impressions GROUP BY prop_id
