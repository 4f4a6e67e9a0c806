-- Staging prices: raw rows with a price, Berlin calendar columns and the price category.
SELECT area, timestamp_utc, timezone('Europe/Berlin', timestamp_utc) AS berlin_time,
       CAST(timezone('Europe/Berlin', timestamp_utc) AS DATE) AS berlin_date, price_eur_mwh, price_type,
       strftime(timezone('Europe/Berlin', timestamp_utc), '%Y-%m-%d') AS date_string,
       CAST(year(timezone('UTC', timestamp_utc)) AS BIGINT) AS year, CAST(month(timezone('UTC', timestamp_utc)) AS BIGINT) AS month,
       CAST(hour(timezone('Europe/Berlin', timestamp_utc)) AS BIGINT) AS hour_berlin,
       CAST(quarter(timezone('UTC', timestamp_utc)) AS BIGINT) AS quarter,
       CASE WHEN price_eur_mwh < 0 THEN 'negative' WHEN price_eur_mwh < 20 THEN 'low' WHEN price_eur_mwh < 50 THEN 'medium'
            WHEN price_eur_mwh < 100 THEN 'high' ELSE 'very_high' END AS price_category
FROM price_readings WHERE price_eur_mwh IS NOT NULL
