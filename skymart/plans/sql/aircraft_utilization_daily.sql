-- Legs, block minutes and airports per aircraft and UTC day.
-- uses: physical_wide
WITH legs AS (
    SELECT aircraft_icao24, CAST(departure_scheduled AT TIME ZONE 'UTC' AS DATE) AS day, departure_airport_iata,
           arrival_airport_iata,
           CASE WHEN arrival_scheduled > departure_scheduled
                THEN CAST(floor(epoch_us(arrival_scheduled - departure_scheduled) / 60000000) AS BIGINT) END AS block
    FROM physical_wide WHERE aircraft_icao24 IS NOT NULL AND departure_scheduled IS NOT NULL
), codes AS (
    SELECT aircraft_icao24, day, departure_airport_iata AS code FROM legs
    UNION ALL SELECT aircraft_icao24, day, arrival_airport_iata FROM legs
)
SELECT l.aircraft_icao24, l.day, count(*) AS legs, CAST(coalesce(sum(l.block), 0) AS BIGINT) AS block_minutes,
       (SELECT count(DISTINCT c.code) FROM codes AS c WHERE c.aircraft_icao24 = l.aircraft_icao24 AND c.day = l.day)
           AS airports
FROM legs AS l GROUP BY l.aircraft_icao24, l.day
