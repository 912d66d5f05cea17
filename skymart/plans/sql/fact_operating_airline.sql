-- The operating airline of each physical flight.
-- uses: operating_wide
SELECT flight_date, departure_airport_iata, arrival_airport_iata, operating_id, operating_code, operating_airline_key
FROM operating_wide
