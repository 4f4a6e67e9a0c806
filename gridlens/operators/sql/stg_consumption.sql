-- Staging consumption: raw rows with a grid load, Berlin calendar columns, UTC year, month and quarter.
SELECT area, timestamp_utc, timezone('Europe/Berlin', timestamp_utc) AS berlin_time,
       CAST(timezone('Europe/Berlin', timestamp_utc) AS DATE) AS berlin_date, grid_load, residual_load,
       pumped_storage_consumption, strftime(timezone('Europe/Berlin', timestamp_utc), '%Y-%m-%d') AS date_string,
       CAST(year(timezone('UTC', timestamp_utc)) AS BIGINT) AS year, CAST(month(timezone('UTC', timestamp_utc)) AS BIGINT) AS month,
       CAST(hour(timezone('Europe/Berlin', timestamp_utc)) AS BIGINT) AS hour_berlin,
       CAST(quarter(timezone('UTC', timestamp_utc)) AS BIGINT) AS quarter
FROM load_readings WHERE grid_load IS NOT NULL
