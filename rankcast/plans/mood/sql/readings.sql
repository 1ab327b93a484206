-- The log with null for NaN. The text is compared because Parquet statistics hide NaN from isnan.
SELECT * REPLACE (CASE WHEN reading::VARCHAR NOT LIKE '%nan' THEN reading END AS reading) FROM sensor_log
