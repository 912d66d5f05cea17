-- Departures, arrivals and movements per airport and day.
-- uses: physical_wide, dim_airport
WITH moves AS (
    SELECT departure_airport_iata AS airport_iata, flight_date, 1 AS dep, 0 AS arr FROM physical_wide
    UNION ALL SELECT arrival_airport_iata, flight_date, 0, 1 FROM physical_wide
), daily AS (
    SELECT airport_iata, flight_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
    FROM moves GROUP BY ALL
)
SELECT d.airport_iata, a.airport_key, d.flight_date, d.departures, d.arrivals, d.departures + d.arrivals AS movements
FROM daily AS d LEFT JOIN dim_airport AS a ON d.airport_iata = a.airport_iata
