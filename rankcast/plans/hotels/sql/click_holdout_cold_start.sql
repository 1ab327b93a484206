WITH pairs AS (
    SELECT DISTINCT srch_id, prop_id, CASE
        WHEN ('0x' || md5('42:' || srch_id || ':' || prop_id)[:8])::BIGINT / 2 ** 32 >= 0.75 THEN 'valid' ELSE 'train'
    END AS split
    FROM train_impressions
    WHERE click_bool <> 0
)
SELECT
    *,
    srch_id NOT IN (SELECT srch_id FROM pairs WHERE split = 'train') AS cold_search,
    prop_id NOT IN (SELECT prop_id FROM pairs WHERE split = 'train') AS cold_hotel
FROM pairs
