-- Delay statistics per route over physical flights.
-- uses: physical_wide
SELECT departure_airport_iata, arrival_airport_iata, count(*) AS flights,
       count(departure_delay_minutes) AS reported_delays, avg(departure_delay_minutes) AS mean_delay,
       CAST(median(departure_delay_minutes) AS DOUBLE) AS median_delay, max(departure_delay_minutes) AS max_delay
FROM physical_wide GROUP BY ALL
