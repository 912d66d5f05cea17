-- Reliability per operating airline code.
-- uses: operating_wide
SELECT operating_code, max(operating_airline_key) AS operating_airline_key, count(*) AS flights,
       count_if(flight_status = 'cancelled') / count(*) AS cancelled_rate,
       count_if(flight_status = 'diverted') / count(*) AS diverted_rate,
       count(arrival_delay_minutes) AS reported_arrivals,
       CASE WHEN count(arrival_delay_minutes) > 0
            THEN count_if(arrival_delay_minutes < 15) / count(arrival_delay_minutes) END AS on_time_rate
FROM operating_wide GROUP BY operating_code
