-- Rows of each report table, and the flights or movements in them.
-- uses: delay_by_route, delay_by_calendar, delay_by_hour, airline_reliability, airport_traffic_daily
SELECT 'delay_by_route' AS report_name, count(*) AS row_count, CAST(coalesce(sum(flights), 0) AS BIGINT) AS flights_total FROM delay_by_route
UNION ALL SELECT 'delay_by_calendar', count(*), CAST(coalesce(sum(flights), 0) AS BIGINT) FROM delay_by_calendar
UNION ALL SELECT 'delay_by_hour', count(*), CAST(coalesce(sum(flights), 0) AS BIGINT) FROM delay_by_hour
UNION ALL SELECT 'airline_reliability', count(*), CAST(coalesce(sum(flights), 0) AS BIGINT) FROM airline_reliability
UNION ALL SELECT 'airport_traffic_daily', count(*), CAST(coalesce(sum(movements), 0) AS BIGINT) FROM airport_traffic_daily
