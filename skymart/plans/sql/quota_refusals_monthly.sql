-- Admitted and refused runs per source and month.
-- uses: quota_check, extraction_runs, current_watermark
SELECT q.source_name, q.usage_month, count_if(q.admitted) AS admitted, count_if(NOT q.admitted) AS refused,
       min(CASE WHEN NOT q.admitted THEN e.execution_start END) AS first_refused_at,
       q.source_name IN (SELECT source_name FROM current_watermark) AS registered
FROM quota_check AS q JOIN extraction_runs AS e ON q.pipeline_run_id = e.pipeline_run_id
GROUP BY q.source_name, q.usage_month
