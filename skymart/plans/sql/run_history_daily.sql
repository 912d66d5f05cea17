-- Daily run outcomes per source.
-- uses: run_audit, extraction_runs
SELECT e.source_name, CAST(a.execution_start AT TIME ZONE 'UTC' AS DATE) AS run_date, count(*) AS runs,
       count_if(a.execution_status = 'SUCCESS') AS succeeded, count_if(a.execution_status = 'FAILED') AS failed,
       count_if(a.execution_status = 'SKIPPED') AS skipped, CAST(sum(a.rows_loaded) AS BIGINT) AS rows_loaded
FROM run_audit AS a JOIN extraction_runs AS e ON a.pipeline_run_id = e.pipeline_run_id
GROUP BY ALL
