-- Runs of hours with no landed batch between a source's first and last landed hour.
-- uses: raw_flights
WITH hours AS (
    SELECT DISTINCT source_endpoint, strptime(substr(batch_id, 7), '%Y%m%d_%H') AS h FROM raw_flights
), steps AS (
    SELECT source_endpoint, h, lag(h) OVER (PARTITION BY source_endpoint ORDER BY h) AS prev FROM hours
)
SELECT source_endpoint, CAST(prev + INTERVAL 1 HOUR AS TIMESTAMP) AS gap_start,
       CAST(epoch(h - prev) / 3600 - 1 AS BIGINT) AS missing_hours
FROM steps WHERE prev IS NOT NULL AND epoch(h - prev) / 3600 > 1
