-- Delay statistics by scheduled UTC departure hour.
-- uses: physical_wide
SELECT CAST(hour(departure_scheduled AT TIME ZONE 'UTC') AS INTEGER) AS hour_utc, count(*) AS flights,
       count(departure_delay_minutes) AS reported_delays, avg(departure_delay_minutes) AS mean_delay,
       count_if(departure_delay_minutes >= 15) AS delayed_15
FROM physical_wide WHERE departure_scheduled IS NOT NULL GROUP BY ALL
