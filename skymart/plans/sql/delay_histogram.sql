-- Departure delay buckets per operating airline.
-- uses: operating_wide
SELECT operating_code,
       CASE WHEN departure_delay_minutes < 0 THEN '<0' WHEN departure_delay_minutes < 15 THEN '0-14'
            WHEN departure_delay_minutes < 30 THEN '15-29' WHEN departure_delay_minutes < 60 THEN '30-59'
            WHEN departure_delay_minutes < 120 THEN '60-119' ELSE '120+' END AS bucket,
       count(*) AS flights
FROM operating_wide WHERE departure_delay_minutes IS NOT NULL GROUP BY ALL
