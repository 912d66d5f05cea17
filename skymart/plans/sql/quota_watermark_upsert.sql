-- The control table after the runs; the update stamp is left out of comparisons.
-- uses: current_watermark, quota_check, extraction_runs, charged_run, quota_usage
WITH admitted AS (
    SELECT q.source_name, arg_max(q.usage_month, (e.execution_start, e.pipeline_run_id)) AS new_month
    FROM quota_check AS q JOIN extraction_runs AS e ON q.pipeline_run_id = e.pipeline_run_id
    WHERE q.admitted GROUP BY q.source_name
), charged AS (
    SELECT source_name, arg_max(execution_start, (execution_start, pipeline_run_id)) AS run_at,
           arg_max(batch_id, (execution_start, pipeline_run_id)) AS batch
    FROM charged_run GROUP BY source_name
)
SELECT w.source_name,
       CAST(CASE WHEN a.new_month IS NOT NULL THEN coalesce(u.requests_used, 0) ELSE w.requests_used_this_month END
            AS BIGINT) AS requests_used_this_month,
       coalesce(a.new_month, w.usage_month) AS usage_month,
       CASE WHEN c.source_name IS NOT NULL THEN c.run_at ELSE w.last_successful_run END AS last_successful_run,
       CASE WHEN c.source_name IS NOT NULL THEN c.batch ELSE w.last_batch_id END AS last_batch_id,
       CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM current_watermark AS w
LEFT JOIN admitted AS a ON a.source_name = w.source_name
LEFT JOIN charged AS c ON c.source_name = w.source_name
LEFT JOIN quota_usage AS u ON u.source_name = w.source_name AND u.usage_month = a.new_month
