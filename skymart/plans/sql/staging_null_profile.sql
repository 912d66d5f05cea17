-- Null count of every staged flight column other than lineage.
-- uses: stg_flights
SELECT 'flight_date' AS column_name, count_if(flight_date IS NULL) AS null_rows, count(*) AS total_rows FROM stg_flights
UNION ALL SELECT 'flight_status', count_if(flight_status IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'departure_airport_name', count_if(departure_airport_name IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'departure_airport_iata', count_if(departure_airport_iata IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'departure_airport_icao', count_if(departure_airport_icao IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'departure_timezone', count_if(departure_timezone IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'departure_terminal', count_if(departure_terminal IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'departure_gate', count_if(departure_gate IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'departure_delay_minutes', count_if(departure_delay_minutes IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'departure_scheduled', count_if(departure_scheduled IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'departure_estimated', count_if(departure_estimated IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'departure_actual', count_if(departure_actual IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'arrival_airport_name', count_if(arrival_airport_name IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'arrival_airport_iata', count_if(arrival_airport_iata IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'arrival_airport_icao', count_if(arrival_airport_icao IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'arrival_timezone', count_if(arrival_timezone IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'arrival_terminal', count_if(arrival_terminal IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'arrival_gate', count_if(arrival_gate IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'arrival_delay_minutes', count_if(arrival_delay_minutes IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'arrival_scheduled', count_if(arrival_scheduled IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'arrival_estimated', count_if(arrival_estimated IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'arrival_actual', count_if(arrival_actual IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'airline_name', count_if(airline_name IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'airline_iata', count_if(airline_iata IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'airline_icao', count_if(airline_icao IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'flight_number', count_if(flight_number IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'flight_iata', count_if(flight_iata IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'flight_icao', count_if(flight_icao IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'codeshare_airline_name', count_if(codeshare_airline_name IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'codeshare_airline_iata', count_if(codeshare_airline_iata IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'codeshare_airline_icao', count_if(codeshare_airline_icao IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'codeshare_flight_number', count_if(codeshare_flight_number IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'is_codeshare', count_if(is_codeshare IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'aircraft_registration', count_if(aircraft_registration IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'aircraft_icao24', count_if(aircraft_icao24 IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'aircraft_type_iata', count_if(aircraft_type_iata IS NULL), count(*) FROM stg_flights
UNION ALL SELECT 'aircraft_type_icao', count_if(aircraft_type_icao IS NULL), count(*) FROM stg_flights
