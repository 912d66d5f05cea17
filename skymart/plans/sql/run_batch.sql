-- Each run's batch label.
-- uses: extraction_runs
SELECT *, 'batch_' || strftime(execution_start AT TIME ZONE 'UTC', '%Y%m%d_%H') AS batch_id FROM extraction_runs
