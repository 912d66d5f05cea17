-- Arrivals followed 45 to 180 minutes later by a departure elsewhere, per airport and arrival day.
-- uses: physical_wide
WITH arr AS (
    SELECT arrival_airport_iata AS airport_iata, raw_id AS arrival_id, departure_airport_iata AS origin,
           arrival_scheduled AS t FROM physical_wide WHERE arrival_scheduled IS NOT NULL
), dep AS (
    SELECT departure_airport_iata AS airport_iata, raw_id AS departure_id, arrival_airport_iata AS destination,
           departure_scheduled AS t FROM physical_wide WHERE departure_scheduled IS NOT NULL
)
SELECT a.airport_iata, CAST(a.t AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS connections,
       count(DISTINCT a.arrival_id) AS arrivals_connecting
FROM arr AS a JOIN dep AS d
  ON a.airport_iata = d.airport_iata AND epoch_us(d.t) - epoch_us(a.t) BETWEEN 2700000000 AND 10800000000
 AND a.arrival_id <> d.departure_id AND d.destination IS DISTINCT FROM a.origin
GROUP BY ALL
