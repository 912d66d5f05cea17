-- Batches written by several successful admitted runs.
-- uses: charged_run, raw_flights
WITH multi AS (
    SELECT r.source_endpoint, c.batch_id, count(*) AS runs
    FROM charged_run AS c JOIN extraction_runs AS r ON r.pipeline_run_id = c.pipeline_run_id
    GROUP BY ALL HAVING count(*) > 1
)
SELECT m.source_endpoint, m.batch_id, m.runs,
       (SELECT min(pipeline_run_id) FROM raw_flights AS f WHERE f.source_endpoint = m.source_endpoint
                                                          AND f.batch_id = m.batch_id) AS surviving_run_id,
       (SELECT count(*) FROM raw_flights AS f WHERE f.source_endpoint = m.source_endpoint
                                                AND f.batch_id = m.batch_id) AS surviving_rows
FROM multi AS m
