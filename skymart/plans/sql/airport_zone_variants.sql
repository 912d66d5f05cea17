-- Airports reported with more than one distinct zone text.
-- uses: stg_flights
WITH pairs AS (
    SELECT airport_iata, timezone, count(*) AS rows FROM (
        SELECT departure_airport_iata AS airport_iata, departure_timezone AS timezone FROM stg_flights
        WHERE departure_airport_iata IS NOT NULL
        UNION ALL SELECT arrival_airport_iata, arrival_timezone FROM stg_flights WHERE arrival_airport_iata IS NOT NULL
    ) AS r GROUP BY ALL
)
SELECT airport_iata, timezone, rows, (timezone LIKE '+%' OR timezone LIKE '-%') AS is_offset
FROM pairs
WHERE airport_iata IN (SELECT airport_iata FROM pairs WHERE timezone IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
