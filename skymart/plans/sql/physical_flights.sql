-- One row per physical operating flight.
-- uses: physical_wide
SELECT flight_date, departure_airport_iata, arrival_airport_iata, operating_id, flight_code, raw_id, flight_status,
       departure_delay_minutes, arrival_delay_minutes, has_codeshare, codeshare_count
FROM physical_wide
