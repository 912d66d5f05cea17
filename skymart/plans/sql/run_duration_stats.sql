-- Run durations per source.
-- uses: extraction_runs
SELECT source_name, count(*) AS runs, count(execution_end) AS ended_runs,
       avg(epoch_us(execution_end - execution_start) / 1e6) AS mean_seconds,
       max(epoch_us(execution_end - execution_start) / 1e6) AS max_seconds,
       count_if(execution_end IS NULL) AS open_runs
FROM extraction_runs GROUP BY source_name
