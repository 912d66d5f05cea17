-- One airport tuple per IATA code over both roles.
-- uses: stg_flights
SELECT airport_iata, airport_icao, airport_name, timezone
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY airport_iata
        ORDER BY airport_name ASC NULLS LAST,
                 CASE WHEN timezone LIKE '+%' OR timezone LIKE '-%' THEN NULL ELSE timezone END ASC NULLS LAST,
                 airport_icao ASC NULLS LAST, timezone ASC NULLS LAST) AS rn
    FROM (
        SELECT departure_airport_iata AS airport_iata, departure_airport_icao AS airport_icao,
               departure_airport_name AS airport_name, departure_timezone AS timezone
        FROM stg_flights WHERE departure_airport_iata IS NOT NULL
        UNION
        SELECT arrival_airport_iata, arrival_airport_icao, arrival_airport_name, arrival_timezone
        FROM stg_flights WHERE arrival_airport_iata IS NOT NULL
    ) AS tuples
) AS ranked
WHERE rn = 1
