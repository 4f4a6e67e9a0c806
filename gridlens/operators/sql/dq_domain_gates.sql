-- Readings that break the physical gates, per area, after latest-delivery deduplication.
WITH g AS (
    SELECT area, timestamp_utc, energy_type, value_mwh FROM gen_readings
    QUALIFY row_number() OVER (PARTITION BY area, timestamp_utc, energy_type ORDER BY loaded_at DESC) = 1
), c AS (
    SELECT area, timestamp_utc, grid_load FROM load_readings
    QUALIFY row_number() OVER (PARTITION BY area, timestamp_utc ORDER BY loaded_at DESC) = 1
), pv AS (
    SELECT area, COUNT(*) AS n FROM g
    WHERE energy_type = 'photovoltaics' AND value_mwh IS NOT NULL AND value_mwh <> 0
      AND hour(timezone('UTC', timestamp_utc)) IN (22, 23, 0, 1, 2, 3, 4)
    GROUP BY area
), neg AS (
    SELECT area, COUNT(*) AS n FROM (
        SELECT area, timestamp_utc, SUM(value_mwh) AS t FROM g WHERE value_mwh IS NOT NULL GROUP BY ALL
    ) WHERE t < 0 GROUP BY area
), gl AS (
    SELECT area, COUNT(*) AS n FROM c WHERE grid_load <= 0 GROUP BY area
), a AS (
    SELECT area FROM gen_readings UNION SELECT area FROM load_readings
)
SELECT a.area, CAST(COALESCE(pv.n, 0) AS BIGINT) AS pv_night_nonzero,
       CAST(COALESCE(neg.n, 0) AS BIGINT) AS negative_total_generation,
       CAST(COALESCE(gl.n, 0) AS BIGINT) AS nonpositive_grid_load
FROM a LEFT JOIN pv ON a.area = pv.area LEFT JOIN neg ON a.area = neg.area LEFT JOIN gl ON a.area = gl.area
