-- Flight statuses outside the accepted list.
-- uses: fact_flight
SELECT flight_status, count(*) AS occurrences
FROM fact_flight
WHERE flight_status IS NOT NULL
  AND flight_status NOT IN ('scheduled', 'active', 'landed', 'cancelled', 'incident', 'diverted')
GROUP BY flight_status
