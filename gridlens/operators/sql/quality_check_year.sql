-- Volume, null, range and completeness figures per raw table for the first UTC year of the generation data.
WITH y AS (SELECT MIN(year(timezone('UTC', timestamp_utc))) AS y FROM gen_readings),
g AS (SELECT g.* FROM gen_readings g, y WHERE year(timezone('UTC', g.timestamp_utc)) = y.y),
c AS (SELECT c.* FROM load_readings c, y WHERE year(timezone('UTC', c.timestamp_utc)) = y.y),
p AS (SELECT p.* FROM price_readings p, y WHERE year(timezone('UTC', p.timestamp_utc)) = y.y)
SELECT 'electricity_generation' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT energy_type) AS BIGINT) AS distinct_types,
       CAST(COUNT(DISTINCT timestamp_utc) AS BIGINT) AS distinct_timestamps,
       MIN(timestamp_utc) AS min_ts, MAX(timestamp_utc) AS max_ts,
       CAST(COUNT(*) FILTER (WHERE timestamp_utc IS NULL) AS BIGINT) AS null_timestamps,
       CAST(COUNT(*) FILTER (WHERE value_mwh IS NULL) AS BIGINT) AS null_values,
       CAST(COUNT(*) FILTER (WHERE energy_type IS NULL) AS BIGINT) AS null_types,
       MIN(value_mwh) AS min_value, MAX(value_mwh) AS max_value, AVG(value_mwh) AS avg_value,
       CASE WHEN COUNT(DISTINCT energy_type) > 0 THEN COUNT(*) / COUNT(DISTINCT energy_type) END AS rows_per_type
FROM g
UNION ALL
SELECT 'grid_consumption', COUNT(*), 0, COUNT(DISTINCT timestamp_utc), MIN(timestamp_utc), MAX(timestamp_utc),
       COUNT(*) FILTER (WHERE timestamp_utc IS NULL), COUNT(*) FILTER (WHERE grid_load IS NULL), 0,
       MIN(grid_load), MAX(grid_load), AVG(grid_load), NULL
FROM c
UNION ALL
SELECT 'electricity_prices', COUNT(*), 0, COUNT(DISTINCT timestamp_utc), MIN(timestamp_utc), MAX(timestamp_utc),
       COUNT(*) FILTER (WHERE timestamp_utc IS NULL), COUNT(*) FILTER (WHERE price_eur_mwh IS NULL), 0,
       MIN(price_eur_mwh), MAX(price_eur_mwh), AVG(price_eur_mwh), NULL
FROM p
