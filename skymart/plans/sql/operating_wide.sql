-- Physical flights with their operating airline code and key.
-- uses: physical_wide, dim_airline
WITH reduced AS (
    SELECT upper_code, airline_key FROM (
        SELECT upper(coalesce(airline_iata, airline_icao)) AS upper_code, airline_key,
               row_number() OVER (PARTITION BY upper(coalesce(airline_iata, airline_icao))
                                  ORDER BY coalesce(airline_iata, airline_icao) ASC NULLS LAST) AS rn
        FROM dim_airline) AS r
    WHERE rn = 1
), coded AS (
    SELECT *, CASE WHEN codeshare_is_object AND codeshare_airline_iata IS NOT NULL THEN upper(codeshare_airline_iata)
                   ELSE upper(coalesce(airline_iata, airline_icao)) END AS operating_code
    FROM physical_wide
)
SELECT coded.*, reduced.airline_key AS operating_airline_key
FROM coded LEFT JOIN reduced ON coded.operating_code = reduced.upper_code
