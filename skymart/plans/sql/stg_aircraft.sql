-- One aircraft per transponder code.
-- uses: stg_flights
SELECT aircraft_icao24, aircraft_registration, aircraft_type_iata, aircraft_type_icao
FROM (
    SELECT aircraft_icao24, aircraft_registration, aircraft_type_iata, aircraft_type_icao,
           row_number() OVER (PARTITION BY aircraft_icao24
                              ORDER BY aircraft_registration ASC NULLS LAST, aircraft_type_iata ASC NULLS LAST,
                                       aircraft_type_icao ASC NULLS LAST) AS rn
    FROM stg_flights WHERE aircraft_icao24 IS NOT NULL
) AS ranked
WHERE rn = 1
