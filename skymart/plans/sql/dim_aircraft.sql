-- Aircraft dimension.
-- uses: stg_aircraft
SELECT md5(aircraft_icao24) AS aircraft_key, aircraft_icao24, aircraft_registration, aircraft_type_iata,
       aircraft_type_icao, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM stg_aircraft
