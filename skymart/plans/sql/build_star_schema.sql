-- Rows of every mart after a full rebuild.
-- uses: dim_airport, dim_airline, dim_aircraft, dim_date, fact_flight
SELECT 'dim_airport' AS table_name, count(*) AS row_count FROM dim_airport
UNION ALL SELECT 'dim_airline', count(*) FROM dim_airline
UNION ALL SELECT 'dim_aircraft', count(*) FROM dim_aircraft
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_flight', count(*) FROM fact_flight
