-- Each physical flight's kept listing with every staged column and the physical-flight columns.
-- uses: stg_flights_wide
WITH eligible AS (
    SELECT *,
           CASE WHEN codeshare_airline_iata IS NOT NULL AND codeshare_flight_number IS NOT NULL
                    THEN upper(codeshare_airline_iata) || ' ' || codeshare_flight_number
                WHEN airline_iata IS NOT NULL AND flight_number IS NOT NULL
                    THEN upper(airline_iata) || ' ' || flight_number
                ELSE coalesce(flight_icao, flight_iata) END AS operating_id
    FROM stg_flights_wide
    WHERE flight_date IS NOT NULL AND departure_airport_iata IS NOT NULL AND arrival_airport_iata IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY flight_date, departure_airport_iata, arrival_airport_iata, operating_id
        ORDER BY codeshare_is_object ASC, airline_iata ASC NULLS LAST, ingestion_timestamp DESC, raw_id ASC) AS rn
    FROM eligible
), counts AS (
    SELECT flight_date AS c_date, departure_airport_iata AS c_dep, arrival_airport_iata AS c_arr,
           operating_id AS c_op,
           CAST(count(DISTINCT CASE WHEN codeshare_is_object THEN coalesce(flight_icao, flight_iata) END) AS INTEGER)
               AS codeshare_count
    FROM eligible GROUP BY ALL
)
SELECT r.* EXCLUDE (rn), coalesce(r.flight_icao, r.flight_iata) AS flight_code,
       r.codeshare_is_object AS has_codeshare, c.codeshare_count
FROM ranked AS r
JOIN counts AS c
  ON r.flight_date IS NOT DISTINCT FROM c.c_date AND r.departure_airport_iata IS NOT DISTINCT FROM c.c_dep
 AND r.arrival_airport_iata IS NOT DISTINCT FROM c.c_arr AND r.operating_id IS NOT DISTINCT FROM c.c_op
WHERE r.rn = 1
