-- Key values occurring more than once in the five declared unique columns.
-- uses: fact_flight, dim_date, dim_airport, dim_airline, dim_aircraft
SELECT 'fact_flight' AS model, 'flight_key' AS column_name, flight_key AS value, count(*) AS occurrences
FROM fact_flight WHERE flight_key IS NOT NULL GROUP BY flight_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM dim_date
WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_airport', 'airport_key', airport_key, count(*) FROM dim_airport
WHERE airport_key IS NOT NULL GROUP BY airport_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_airline', 'airline_key', airline_key, count(*) FROM dim_airline
WHERE airline_key IS NOT NULL GROUP BY airline_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_aircraft', 'aircraft_key', aircraft_key, count(*) FROM dim_aircraft
WHERE aircraft_key IS NOT NULL GROUP BY aircraft_key HAVING count(*) > 1
