-- The quota replayed run by run for each source, in start order.
-- uses: extraction_runs, current_watermark
WITH RECURSIVE ordered AS (
    SELECT e.pipeline_run_id, e.source_name, e.error_text,
           strftime(e.execution_start AT TIME ZONE 'UTC', '%Y-%m') AS m,
           row_number() OVER (PARTITION BY e.source_name ORDER BY e.execution_start, e.pipeline_run_id) AS n,
           w.source_name IS NOT NULL AS registered, w.usage_month AS w_month, w.requests_used_this_month AS w_used
    FROM extraction_runs AS e LEFT JOIN current_watermark AS w ON e.source_name = w.source_name
), replay AS (
    SELECT pipeline_run_id, source_name, m, n, error_text, registered, w_month, w_used,
           CASE WHEN NOT registered THEN 0 WHEN w_month = m THEN w_used ELSE 0 END AS used_before
    FROM ordered WHERE n = 1
    UNION ALL
    SELECT o.pipeline_run_id, o.source_name, o.m, o.n, o.error_text, o.registered, o.w_month, o.w_used,
           CASE WHEN NOT o.registered THEN 0
                WHEN o.m = p.m THEN p.used_before
                    + CASE WHEN p.used_before < 100 AND p.error_text IS NULL THEN 1 ELSE 0 END
                WHEN o.w_month = o.m THEN o.w_used ELSE 0 END
    FROM replay AS p JOIN ordered AS o ON o.source_name = p.source_name AND o.n = p.n + 1
)
SELECT pipeline_run_id, source_name, m AS usage_month, CAST(used_before AS BIGINT) AS used_before,
       registered AND used_before < 100 AS admitted
FROM replay
