-- Monthly usage per registered source.
-- uses: charged_run, current_watermark
WITH monthly AS (
    SELECT source_name, usage_month, count(*) AS charged,
           arg_max(execution_start, (execution_start, pipeline_run_id)) AS last_run,
           arg_max(batch_id, (execution_start, pipeline_run_id)) AS last_batch
    FROM charged_run GROUP BY ALL
), keys AS (
    SELECT source_name, usage_month FROM monthly
    UNION SELECT source_name, usage_month FROM current_watermark
)
SELECT k.source_name, k.usage_month,
       CAST(coalesce(w.requests_used_this_month, 0) + coalesce(m.charged, 0) AS BIGINT) AS requests_used,
       coalesce(m.last_run, w.last_successful_run) AS last_successful_run,
       CASE WHEN m.source_name IS NOT NULL THEN m.last_batch ELSE w.last_batch_id END AS last_batch_id
FROM keys AS k
LEFT JOIN monthly AS m ON m.source_name = k.source_name AND m.usage_month = k.usage_month
LEFT JOIN current_watermark AS w ON w.source_name = k.source_name AND w.usage_month = k.usage_month
