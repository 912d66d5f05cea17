-- Runs with no recorded end and the raw rows they left.
-- uses: extraction_runs, raw_flights
SELECT e.pipeline_run_id, e.source_name, e.execution_start,
       (SELECT count(*) FROM raw_flights AS r WHERE r.pipeline_run_id = e.pipeline_run_id) AS rows_in_raw
FROM extraction_runs AS e WHERE e.execution_end IS NULL
