-- One airline tuple per IATA-else-ICAO code, marketing and operating roles together.
-- uses: stg_flights
SELECT airline_iata, airline_icao, airline_name
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY coalesce(airline_iata, airline_icao)
        ORDER BY airline_name ASC NULLS LAST, airline_iata ASC NULLS LAST, airline_icao ASC NULLS LAST) AS rn
    FROM (
        SELECT airline_iata, airline_icao, airline_name FROM stg_flights
        WHERE airline_iata IS NOT NULL OR airline_icao IS NOT NULL
        UNION
        SELECT codeshare_airline_iata, codeshare_airline_icao, codeshare_airline_name FROM stg_flights
        WHERE is_codeshare AND codeshare_airline_iata IS NOT NULL
    ) AS tuples
) AS ranked
WHERE rn = 1
