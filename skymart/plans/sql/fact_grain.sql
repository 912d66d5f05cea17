-- The fact's kept listing per flight date, flight code and route.
-- uses: stg_flights
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY flight_date, coalesce(flight_icao, flight_iata), departure_airport_iata, arrival_airport_iata
        ORDER BY is_codeshare ASC, airline_iata ASC NULLS LAST, ingestion_timestamp DESC, raw_id ASC) AS rn
    FROM stg_flights
    WHERE flight_date IS NOT NULL AND departure_airport_iata IS NOT NULL AND arrival_airport_iata IS NOT NULL
) AS ranked
WHERE rn = 1
