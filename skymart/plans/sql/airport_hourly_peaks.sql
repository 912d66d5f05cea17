-- Busiest UTC hour per airport by scheduled movements.
-- uses: physical_wide
WITH moves AS (
    SELECT departure_airport_iata AS airport_iata, departure_scheduled AS moved_at FROM physical_wide
    UNION ALL SELECT arrival_airport_iata, arrival_scheduled FROM physical_wide
), hourly AS (
    SELECT airport_iata, CAST(hour(moved_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS movements
    FROM moves WHERE moved_at IS NOT NULL GROUP BY ALL
)
SELECT airport_iata, peak_hour, peak_movements, total_movements FROM (
    SELECT airport_iata, hour AS peak_hour, movements AS peak_movements,
           CAST(sum(movements) OVER (PARTITION BY airport_iata) AS BIGINT) AS total_movements,
           row_number() OVER (PARTITION BY airport_iata ORDER BY movements DESC, hour ASC) AS rn
    FROM hourly) AS r
WHERE rn = 1
