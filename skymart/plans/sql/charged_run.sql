-- Admitted runs without an error.
-- uses: quota_check, run_batch
SELECT r.pipeline_run_id, r.source_name, q.usage_month, r.execution_start, r.batch_id
FROM run_batch AS r JOIN quota_check AS q ON r.pipeline_run_id = q.pipeline_run_id
WHERE q.admitted AND r.error_text IS NULL
