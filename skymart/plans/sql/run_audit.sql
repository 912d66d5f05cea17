-- One audit row per run.
-- uses: extraction_runs, quota_check, page_envelope, extraction_run
WITH extracted AS (
    SELECT pipeline_run_id, sum(json_array_length(data)) AS n FROM page_envelope WHERE loadable GROUP BY 1
), loaded AS (
    SELECT pipeline_run_id, count(*) AS n FROM extraction_run GROUP BY 1
), joined AS (
    SELECT e.*, NOT coalesce(q.admitted, false) AS skipped, coalesce(x.n, 0) AS ext, coalesce(l.n, 0) AS ld
    FROM extraction_runs AS e
    LEFT JOIN quota_check AS q ON q.pipeline_run_id = e.pipeline_run_id
    LEFT JOIN extracted AS x ON x.pipeline_run_id = e.pipeline_run_id
    LEFT JOIN loaded AS l ON l.pipeline_run_id = e.pipeline_run_id
)
SELECT pipeline_run_id, execution_start, execution_end,
       CAST(CASE WHEN skipped THEN 0 ELSE ext END AS BIGINT) AS rows_extracted,
       CAST(CASE WHEN skipped THEN 0 ELSE ld END AS BIGINT) AS rows_loaded,
       CAST(CASE WHEN skipped THEN 0 ELSE greatest(0, ext - ld) END AS BIGINT) AS rows_rejected,
       CASE WHEN skipped THEN 'SKIPPED' WHEN error_text IS NOT NULL THEN 'FAILED' ELSE 'SUCCESS' END AS execution_status,
       CASE WHEN skipped THEN 'Monthly API quota exhausted' WHEN error_text IS NOT NULL THEN error_text END
           AS failure_reason
FROM joined
