-- Marketing airlines per operating airline.
-- uses: stg_flights_wide
SELECT upper(codeshare_airline_iata) AS operating_code, upper(coalesce(airline_iata, airline_icao)) AS marketing_code,
       count(*) AS listings,
       count(DISTINCT (coalesce(CAST(flight_date AS VARCHAR), '<null>') || '|'
                       || coalesce(coalesce(flight_icao, flight_iata), '<null>'))) AS distinct_flights
FROM stg_flights_wide
WHERE codeshare_is_object AND codeshare_airline_iata IS NOT NULL
GROUP BY ALL
