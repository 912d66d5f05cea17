-- Null counts of the nine declared not-null columns.
-- uses: fact_flight, dim_date, dim_airport, dim_airline, dim_aircraft
SELECT 'fact_flight' AS model, 'flight_key' AS column_name, count_if(flight_key IS NULL) AS violations FROM fact_flight
UNION ALL SELECT 'fact_flight', 'date_key', count_if(date_key IS NULL) FROM fact_flight
UNION ALL SELECT 'fact_flight', 'departure_airport_key', count_if(departure_airport_key IS NULL) FROM fact_flight
UNION ALL SELECT 'fact_flight', 'arrival_airport_key', count_if(arrival_airport_key IS NULL) FROM fact_flight
UNION ALL SELECT 'dim_date', 'date_key', count_if(date_key IS NULL) FROM dim_date
UNION ALL SELECT 'dim_airport', 'airport_key', count_if(airport_key IS NULL) FROM dim_airport
UNION ALL SELECT 'dim_airport', 'airport_iata', count_if(airport_iata IS NULL) FROM dim_airport
UNION ALL SELECT 'dim_airline', 'airline_key', count_if(airline_key IS NULL) FROM dim_airline
UNION ALL SELECT 'dim_aircraft', 'aircraft_key', count_if(aircraft_key IS NULL) FROM dim_aircraft
