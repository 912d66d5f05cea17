-- Flights and mean departure delay per departure airport.
-- uses: fact_flight, dim_airport
SELECT d.airport_iata, count(*) AS flights, avg(f.departure_delay_minutes) AS mean_departure_delay
FROM fact_flight AS f LEFT JOIN dim_airport AS d ON f.departure_airport_key = d.airport_key
GROUP BY d.airport_iata
