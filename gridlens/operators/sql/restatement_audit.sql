-- Generation keys delivered with more than one distinct value (NULL counts as a value).
SELECT area, timestamp_utc, energy_type, CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(COUNT(DISTINCT value_mwh) + MAX(CASE WHEN value_mwh IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       arg_min_null(value_mwh, loaded_at) AS first_value, arg_max_null(value_mwh, loaded_at) AS latest_value,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS latest_loaded_at,
       arg_max_null(value_mwh, loaded_at) - arg_min_null(value_mwh, loaded_at) AS change
FROM gen_readings
GROUP BY area, timestamp_utc, energy_type
HAVING COUNT(DISTINCT value_mwh) + MAX(CASE WHEN value_mwh IS NULL THEN 1 ELSE 0 END) > 1
