-- Delay statistics by calendar attribute.
-- uses: physical_wide, dim_date
WITH joined AS (
    SELECT p.departure_delay_minutes AS delay, d.month_name, d.day_of_week_name, d.season,
           CAST(d.is_weekend AS VARCHAR) AS is_weekend
    FROM physical_wide AS p JOIN dim_date AS d ON p.flight_date = d.full_date
), attrs AS (
    SELECT 'month_name' AS attribute, month_name AS value, delay FROM joined
    UNION ALL SELECT 'day_of_week_name', day_of_week_name, delay FROM joined
    UNION ALL SELECT 'season', season, delay FROM joined
    UNION ALL SELECT 'is_weekend', is_weekend, delay FROM joined
)
SELECT attribute, value, count(*) AS flights, count(delay) AS reported_delays, avg(delay) AS mean_delay,
       CAST(median(delay) AS DOUBLE) AS median_delay, max(delay) AS max_delay
FROM attrs GROUP BY ALL
