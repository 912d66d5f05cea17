-- How far estimated arrival times miss the actual ones, by whole hours ahead.
-- uses: stg_flights_wide
WITH snapshots AS (
    SELECT DISTINCT ON (raw_id) flight_date, coalesce(flight_icao, flight_iata) AS flight_code, departure_airport_iata, arrival_airport_iata,
           raw_id, ingestion_timestamp, arrival_estimated, arrival_actual
    FROM stg_flights_wide
    WHERE flight_date IS NOT NULL AND departure_airport_iata IS NOT NULL AND arrival_airport_iata IS NOT NULL
      AND coalesce(flight_icao, flight_iata) IS NOT NULL
),
arrivals AS (
    SELECT DISTINCT ON (flight_date, flight_code, departure_airport_iata, arrival_airport_iata)
           flight_date, flight_code, departure_airport_iata, arrival_airport_iata, arrival_actual AS arrived_at
    FROM snapshots WHERE arrival_actual IS NOT NULL
    ORDER BY flight_date, flight_code, departure_airport_iata, arrival_airport_iata, ingestion_timestamp DESC, raw_id
),
forecasts AS (
    SELECT (epoch_us(arrived_at) - epoch_us(ingestion_timestamp)) // 3600000000 AS lead_hours,
           (epoch_us(arrival_estimated) - epoch_us(arrived_at)) / 60000000 AS error
    FROM snapshots JOIN arrivals USING (flight_date, flight_code, departure_airport_iata, arrival_airport_iata)
    WHERE arrival_estimated IS NOT NULL AND ingestion_timestamp < arrived_at
)
SELECT lead_hours, count(*) AS forecasts, avg(error) AS mean_error_minutes, avg(abs(error)) AS mean_abs_error_minutes,
       count(*) FILTER (WHERE abs(error) < 15) / count(*) AS within_15_rate
FROM forecasts GROUP BY lead_hours
