-- States of every listing and the time span in which each was the newest known.
-- uses: stg_flights
WITH snaps AS (
    SELECT flight_date, coalesce(flight_icao, flight_iata) AS flight_code, departure_airport_iata, arrival_airport_iata,
           ingestion_timestamp, flight_status, departure_estimated, arrival_estimated, departure_gate
    FROM stg_flights
    WHERE flight_date IS NOT NULL AND departure_airport_iata IS NOT NULL AND arrival_airport_iata IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_date, flight_code, departure_airport_iata, arrival_airport_iata, ingestion_timestamp
                               ORDER BY raw_id) = 1
), marked AS (
    SELECT *, lag(ingestion_timestamp) OVER w IS NULL
        OR (flight_status, departure_estimated, arrival_estimated, departure_gate) IS DISTINCT FROM
           (lag(flight_status) OVER w, lag(departure_estimated) OVER w, lag(arrival_estimated) OVER w, lag(departure_gate) OVER w) AS opens
    FROM snaps
    WINDOW w AS (PARTITION BY flight_date, flight_code, departure_airport_iata, arrival_airport_iata ORDER BY ingestion_timestamp)
)
SELECT flight_date, flight_code, departure_airport_iata, arrival_airport_iata, flight_status, departure_estimated, arrival_estimated,
       departure_gate, ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER
       (PARTITION BY flight_date, flight_code, departure_airport_iata, arrival_airport_iata ORDER BY ingestion_timestamp) AS valid_to
FROM marked WHERE opens
