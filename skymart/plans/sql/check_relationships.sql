-- Fact date keys missing from the calendar.
-- uses: fact_flight, dim_date
SELECT f.date_key, count(*) AS orphan_rows
FROM fact_flight AS f
WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_key = f.date_key)
GROUP BY f.date_key
