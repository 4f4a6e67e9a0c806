-- Bronze store after streaming every landed file: readings of the latest copy of each chunk (latest copy per chunk; broken bodies, short pairs and nulls skipped).
WITH idx AS (
    SELECT DISTINCT area, series_id, UNNEST(timestamps) AS chunk_start_ms FROM chunk_index
), latest AS (
    SELECT p.area, p.series_id, p.chunk_start_ms, arg_max(p.body, p.landed_at) AS body, MAX(p.landed_at) AS landed_at
    FROM chunk_payloads p
    GROUP BY ALL
), pairs AS (
    SELECT area, series_id,
           UNNEST(CASE WHEN json_valid(body) THEN from_json(body, '{"series": "DOUBLE[][]"}').series END) AS pair
    FROM latest
), r AS (
    SELECT area, series_id, to_timestamp(CAST(pair[1] AS BIGINT) / 1000) AS datetime, pair[2] AS value
    FROM pairs WHERE len(pair) >= 2 AND pair[2] IS NOT NULL
)
SELECT r.area, r.series_id, COALESCE(c.series_name, 'unknown') AS series_name, COALESCE(c.domain, 'unknown') AS domain,
       r.datetime, r.value, CAST(year(timezone('UTC', r.datetime)) AS INTEGER) AS year
FROM r LEFT JOIN series_catalog c ON r.series_id = c.series_id
