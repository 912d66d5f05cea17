-- raw_id values stored more than once.
-- uses: raw_flights
SELECT raw_id, min(batch_id) AS batch_id, count(*) AS copies FROM raw_flights GROUP BY raw_id HAVING count(*) > 1
