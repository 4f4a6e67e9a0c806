-- Chunks a backfill must fetch, for the range from three days after the first landed chunk to eight days after the last.
WITH span AS (
    SELECT epoch_ms(CAST(CAST(timezone('UTC', to_timestamp(MIN(chunk_start_ms) / 1000)) AS DATE) + 3 AS TIMESTAMP)) AS s,
           epoch_ms(CAST(CAST(timezone('UTC', to_timestamp(MAX(chunk_start_ms) / 1000)) AS DATE) + 8 AS TIMESTAMP)) AS e
    FROM chunk_payloads
), c AS (
    SELECT DISTINCT area, series_id, UNNEST(timestamps) AS chunk_start_ms FROM chunk_index
), k AS (
    SELECT c.* FROM c, span WHERE c.chunk_start_ms <= span.e
), b AS (
    SELECT k.area, k.series_id, MAX(CASE WHEN chunk_start_ms < span.s THEN chunk_start_ms END) AS below,
           MAX(CASE WHEN chunk_start_ms >= span.s THEN 1 ELSE 0 END) AS any_after, MAX(chunk_start_ms) AS last
    FROM k, span GROUP BY k.area, k.series_id
)
SELECT k.area, k.series_id, k.chunk_start_ms
FROM k JOIN b ON k.area = b.area AND k.series_id = b.series_id
WHERE CASE WHEN b.any_after = 1 THEN k.chunk_start_ms >= COALESCE(b.below, k.chunk_start_ms)
           ELSE k.chunk_start_ms = b.last END
