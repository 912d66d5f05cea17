-- Seven-day trailing on-time arrival rate per operating airline and day.
-- uses: operating_wide
WITH daily AS (
    SELECT operating_code, flight_date, count(*) AS flights, count(arrival_delay_minutes) AS reported,
           count_if(arrival_delay_minutes < 15) AS on_time
    FROM operating_wide WHERE operating_code IS NOT NULL GROUP BY ALL
)
SELECT a.operating_code, a.flight_date, CAST(sum(b.flights) AS BIGINT) AS flights_7d,
       CAST(sum(b.reported) AS BIGINT) AS reported_7d,
       CASE WHEN sum(b.reported) > 0 THEN sum(b.on_time) / sum(b.reported) END AS on_time_rate_7d
FROM daily AS a JOIN daily AS b
  ON a.operating_code = b.operating_code AND b.flight_date BETWEEN a.flight_date - 6 AND a.flight_date
GROUP BY a.operating_code, a.flight_date
