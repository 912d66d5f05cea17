-- First month of service per route.
-- uses: physical_wide
WITH firsts AS (
    SELECT departure_airport_iata, arrival_airport_iata, min(strftime(flight_date, '%Y-%m')) AS first_month
    FROM physical_wide GROUP BY ALL
)
SELECT f.departure_airport_iata, f.arrival_airport_iata, f.first_month, min(p.flight_date) AS first_flight_date,
       count(*) AS flights_in_first_month
FROM firsts AS f JOIN physical_wide AS p
  ON p.departure_airport_iata = f.departure_airport_iata AND p.arrival_airport_iata = f.arrival_airport_iata
 AND strftime(p.flight_date, '%Y-%m') = f.first_month
GROUP BY ALL
