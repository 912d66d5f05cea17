-- Fact rows sharing date, flight identifier and both airport keys.
-- uses: fact_flight
SELECT date_key, coalesce(flight_icao, flight_iata) AS flight_identifier, departure_airport_key, arrival_airport_key,
       count(*) AS duplicate_count
FROM fact_flight
GROUP BY ALL
HAVING count(*) > 1
