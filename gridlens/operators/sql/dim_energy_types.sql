-- Energy-type dimension numbered by category, then type (byte order).
SELECT energy_type, category, CAST(CASE WHEN category = 'renewable' THEN 1 ELSE 0 END AS BIGINT) AS is_renewable,
       CAST(row_number() OVER (ORDER BY CAST(category AS BLOB), CAST(energy_type AS BLOB)) AS BIGINT) AS energy_type_key
FROM (SELECT DISTINCT energy_type, category FROM gen_readings WHERE value_mwh IS NOT NULL AND category IS NOT NULL)
