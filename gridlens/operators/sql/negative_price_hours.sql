-- Per area and local date: priced hours, negative hours and the lowest hourly mean price (latest delivery per slot).
WITH p AS (
    SELECT area, timestamp_utc, price_eur_mwh FROM price_readings
    QUALIFY row_number() OVER (PARTITION BY area, timestamp_utc ORDER BY loaded_at DESC) = 1
), h AS (
    SELECT area, CAST(timezone('Europe/Berlin', timestamp_utc) AS DATE) AS date,
           hour(timezone('Europe/Berlin', timestamp_utc)) AS hr, AVG(price_eur_mwh) AS m
    FROM p WHERE price_eur_mwh IS NOT NULL GROUP BY ALL
)
SELECT area, date, CAST(COUNT(*) AS BIGINT) AS priced_hours, CAST(COUNT(*) FILTER (WHERE m < 0) AS BIGINT) AS negative_hours,
       MIN(m) AS min_hour_price
FROM h GROUP BY area, date
