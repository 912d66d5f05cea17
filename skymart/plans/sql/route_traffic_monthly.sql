-- Flights, operators and codeshare listings per route and month.
-- uses: operating_wide
SELECT departure_airport_iata, arrival_airport_iata, strftime(flight_date, '%Y-%m') AS month, count(*) AS flights,
       count(DISTINCT operating_code) AS operators, CAST(sum(codeshare_count) AS BIGINT) AS codeshare_listings
FROM operating_wide GROUP BY ALL
