-- Top ten routes by mean departure delay per month.
-- uses: physical_wide
WITH monthly AS (
    SELECT strftime(flight_date, '%Y-%m') AS month, departure_airport_iata, arrival_airport_iata,
           avg(departure_delay_minutes) AS mean_delay, count(*) AS reported_delays
    FROM physical_wide WHERE departure_delay_minutes IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
)
SELECT month, rank, departure_airport_iata, arrival_airport_iata, mean_delay, reported_delays FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY mean_delay DESC, reported_delays DESC,
                                      departure_airport_iata ASC, arrival_airport_iata ASC) AS INTEGER) AS rank
    FROM monthly) AS r
WHERE rank <= 10
