-- Staged rows keyed by listing: date, flight code and route.
-- uses: stg_flights
SELECT *, coalesce(flight_icao, flight_iata) AS flight_code FROM stg_flights
