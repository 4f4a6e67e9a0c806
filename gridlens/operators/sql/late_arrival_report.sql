-- Rows delivered more than 48 hours after the end of their local day, per table, area and date.
WITH r AS (
    SELECT 'gen_readings' AS table_name, area, date, timestamp_utc, loaded_at FROM gen_readings
    UNION ALL SELECT 'load_readings', area, date, timestamp_utc, loaded_at FROM load_readings
    UNION ALL SELECT 'price_readings', area, date, timestamp_utc, loaded_at FROM price_readings
), d AS (
    SELECT table_name, area, date,
           floor(epoch(loaded_at)) - floor(epoch(timezone('Europe/Berlin',
               CAST(CAST(timezone('Europe/Berlin', timestamp_utc) AS DATE) + 1 AS TIMESTAMP)))) AS delay
    FROM r
)
SELECT table_name, area, date, CAST(COUNT(*) FILTER (WHERE delay > 48 * 3600) AS BIGINT) AS late_rows,
       CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(floor(MAX(delay) / 3600) AS BIGINT) AS max_delay_hours
FROM d GROUP BY table_name, area, date
HAVING COUNT(*) FILTER (WHERE delay > 48 * 3600) > 0
