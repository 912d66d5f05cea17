-- Airline dimension.
-- uses: stg_airlines
SELECT md5(coalesce(airline_iata, airline_icao)) AS airline_key, airline_iata, airline_icao, airline_name,
       CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM stg_airlines
