-- What the audit log and the control table hold after each drop of runs, read off one replay of all runs up to the cut.
-- uses: extraction_runs, quota_watermarks, current_watermark, quota_check, run_audit
WITH drops AS (
    SELECT * FROM (VALUES (1, TIMESTAMPTZ '2026-01-16 00:00:00+00'), (2, TIMESTAMPTZ '2026-06-16 00:00:00+00'),
                          (3, TIMESTAMPTZ 'infinity'), (4, TIMESTAMPTZ 'infinity')) AS d(drop_no, until)
), logged AS (
    SELECT e.source_name, e.pipeline_run_id, e.execution_start, q.usage_month, q.admitted,
           q.admitted AND e.error_text IS NULL AS charged, a.execution_status, a.rows_loaded
    FROM extraction_runs AS e JOIN quota_check AS q ON q.pipeline_run_id = e.pipeline_run_id
    JOIN run_audit AS a ON a.pipeline_run_id = e.pipeline_run_id
), totals AS (
    SELECT d.drop_no, l.source_name, count(*) AS runs, count(*) FILTER (WHERE execution_status = 'SKIPPED') AS skipped,
           sum(rows_loaded) AS loaded, arg_max(usage_month, (execution_start, pipeline_run_id)) FILTER (WHERE admitted) AS last_month
    FROM drops AS d JOIN logged AS l ON l.execution_start < d.until GROUP BY d.drop_no, l.source_name
), charged AS (
    SELECT d.drop_no, l.source_name, l.usage_month, count(*) AS requests
    FROM drops AS d JOIN logged AS l ON l.charged AND l.execution_start < d.until GROUP BY ALL
)
SELECT CAST(d.drop_no AS INTEGER) AS drop_no, s.source_name, coalesce(t.runs, 0) AS logged_runs, coalesce(t.skipped, 0) AS skipped_runs,
       CAST(coalesce(t.loaded, 0) AS BIGINT) AS loaded_rows,
       CAST(CASE WHEN t.last_month IS NULL THEN w.requests_used_this_month
                 ELSE coalesce(c.requests, 0) + CASE WHEN w.usage_month = t.last_month THEN w.requests_used_this_month ELSE 0 END
            END AS BIGINT) AS requests_used_this_month,
       coalesce(t.last_month, w.usage_month) AS usage_month
FROM drops AS d CROSS JOIN (SELECT source_name FROM extraction_runs UNION SELECT source_name FROM quota_watermarks) AS s
LEFT JOIN totals AS t ON t.drop_no = d.drop_no AND t.source_name = s.source_name
LEFT JOIN current_watermark AS w ON w.source_name = s.source_name
LEFT JOIN charged AS c ON c.drop_no = d.drop_no AND c.source_name = s.source_name AND c.usage_month = t.last_month
