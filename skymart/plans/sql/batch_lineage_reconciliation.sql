-- Per landed batch, what became of its rows.
-- uses: raw_flights, stg_flights_wide, quarantine_split, fact_flight
WITH staged AS (
    SELECT source_endpoint, batch_id, count(*) AS raw_rows,
           count_if(flight_date IS NOT NULL AND departure_airport_iata IS NOT NULL AND arrival_airport_iata IS NOT NULL) AS eligible_rows
    FROM stg_flights_wide GROUP BY ALL
), origin AS (SELECT DISTINCT raw_id, source_endpoint, batch_id FROM raw_flights),
rejected AS (
    SELECT o.source_endpoint, o.batch_id, count(*) AS n FROM quarantine_split AS q JOIN origin AS o ON o.raw_id = q.raw_id GROUP BY ALL
), kept AS (
    SELECT o.source_endpoint, o.batch_id, count(*) AS n FROM fact_flight AS f JOIN origin AS o ON o.raw_id = f.raw_id GROUP BY ALL
)
SELECT s.source_endpoint, s.batch_id, s.raw_rows, s.raw_rows AS staged_rows, coalesce(r.n, 0) AS quarantined_rows, s.eligible_rows,
       coalesce(k.n, 0) AS fact_rows
FROM staged AS s LEFT JOIN rejected AS r ON r.source_endpoint = s.source_endpoint AND r.batch_id = s.batch_id
LEFT JOIN kept AS k ON k.source_endpoint = s.source_endpoint AND k.batch_id = s.batch_id
