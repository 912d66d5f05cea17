-- Newest load per endpoint and its age at 2026-07-01 00:00 UTC against a 24-hour limit.
-- uses: raw_flights
SELECT source_endpoint, max(ingestion_timestamp) AS last_loaded_at,
       CAST(floor(epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00' - max(ingestion_timestamp)) / 60000000) AS BIGINT)
           AS age_minutes,
       floor(epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00' - max(ingestion_timestamp)) / 60000000) > 1440 AS is_stale
FROM raw_flights
GROUP BY source_endpoint
