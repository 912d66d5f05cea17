-- Figures of each flight date two days on, beside those of the whole feed.
-- uses: stg_flights_wide, physical_flights
WITH known AS (
    SELECT *, CASE WHEN codeshare_airline_iata IS NOT NULL AND codeshare_flight_number IS NOT NULL
                       THEN upper(codeshare_airline_iata) || ' ' || codeshare_flight_number
                   WHEN airline_iata IS NOT NULL AND flight_number IS NOT NULL THEN upper(airline_iata) || ' ' || flight_number
                   ELSE coalesce(flight_icao, flight_iata) END AS operating_id
    FROM stg_flights_wide
    WHERE departure_airport_iata IS NOT NULL AND arrival_airport_iata IS NOT NULL
      AND ingestion_timestamp < CAST(flight_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC'
),
closed AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY flight_date, departure_airport_iata, arrival_airport_iata, operating_id
                               ORDER BY codeshare_is_object, airline_iata NULLS LAST, ingestion_timestamp DESC, raw_id) = 1
),
newest AS (SELECT max(ingestion_timestamp) AS loaded FROM stg_flights_wide)
SELECT f.flight_date, count(c.flight_date) AS closed_flights, count(*) AS final_flights,
       count(*) FILTER (WHERE c.flight_status = 'cancelled') AS closed_cancelled,
       count(*) FILTER (WHERE f.flight_status = 'cancelled') AS final_cancelled,
       avg(c.departure_delay_minutes) AS closed_mean_delay, avg(f.departure_delay_minutes) AS final_mean_delay,
       count(*) FILTER (WHERE c.flight_date IS NOT NULL AND (c.flight_status IS DISTINCT FROM f.flight_status
                              OR c.departure_delay_minutes IS DISTINCT FROM f.departure_delay_minutes)) AS restated_flights
FROM physical_flights f LEFT JOIN closed c
  ON c.flight_date = f.flight_date AND c.departure_airport_iata = f.departure_airport_iata
 AND c.arrival_airport_iata = f.arrival_airport_iata AND c.operating_id IS NOT DISTINCT FROM f.operating_id
WHERE (SELECT loaded FROM newest) >= CAST(f.flight_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY f.flight_date
