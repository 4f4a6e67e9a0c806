-- Completeness of biomass in the first UTC year of the generation data.
WITH y AS (SELECT MIN(year(timezone('UTC', timestamp_utc))) AS y FROM gen_readings)
SELECT area, CAST(COUNT(*) AS BIGINT) AS total_records, CAST(COUNT(DISTINCT timestamp_utc) AS BIGINT) AS unique_timestamps,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT energy_type) AS expected_per_type,
       CAST((make_date(MIN(y.y) + 1, 1, 1) - make_date(MIN(y.y), 1, 1)) * 96 AS BIGINT) AS expected_slots,
       CAST((make_date(MIN(y.y) + 1, 1, 1) - make_date(MIN(y.y), 1, 1)) * 96 - COUNT(DISTINCT timestamp_utc) AS BIGINT)
         AS missing_slots
FROM gen_readings g, y
WHERE year(timezone('UTC', g.timestamp_utc)) = y.y AND energy_type = 'biomass'
GROUP BY area
