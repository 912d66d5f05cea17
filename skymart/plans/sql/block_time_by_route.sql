-- Scheduled and actual block minutes per route for flights that flew.
-- uses: physical_wide
SELECT departure_airport_iata, arrival_airport_iata, count(*) AS flights,
       avg(epoch_us(arrival_scheduled - departure_scheduled) / 60000000.0) AS mean_scheduled_minutes,
       avg(epoch_us(arrival_actual - departure_actual) / 60000000.0) AS mean_actual_minutes
FROM physical_wide
WHERE departure_scheduled < arrival_scheduled AND departure_actual IS NOT NULL AND arrival_actual IS NOT NULL
  AND departure_actual < arrival_actual
GROUP BY ALL
