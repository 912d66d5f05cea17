-- Gaps between consecutive runs of each source against the polling schedule.
-- uses: extraction_runs, source_schedules
WITH gaps AS (
    SELECT source_name, execution_start,
           (epoch_us(lead(execution_start) OVER w) - epoch_us(execution_start)) / 60000000.0 AS gap
    FROM extraction_runs WINDOW w AS (PARTITION BY source_name ORDER BY execution_start, pipeline_run_id)
), intended AS (
    SELECT source_name, valid_from, min(interval_minutes) AS minutes FROM source_schedules GROUP BY ALL
), compared AS (
    SELECT g.source_name, gap, CASE WHEN gap IS NOT NULL THEN
        (SELECT arg_max({'m': minutes}, valid_from).m FROM intended i WHERE i.source_name = g.source_name AND valid_from <= execution_start) END AS minutes
    FROM gaps g
)
SELECT source_name, count(*) AS runs, min(gap) AS min_gap_minutes, median(gap) AS median_gap_minutes, max(gap) AS max_gap_minutes,
       count(minutes) AS scheduled_gaps, count(*) FILTER (gap > minutes) AS late_gaps,
       avg(abs(gap - minutes)) AS mean_abs_deviation_minutes
FROM compared GROUP BY source_name
