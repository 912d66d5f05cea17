-- The latest run owning a loadable page, per touched batch.
-- uses: page_envelope, run_batch
SELECT source_endpoint, batch_id, pipeline_run_id AS winning_run_id FROM (
    SELECT r.source_endpoint, r.batch_id, r.pipeline_run_id,
           row_number() OVER (PARTITION BY r.source_endpoint, r.batch_id
                              ORDER BY r.execution_start DESC, r.pipeline_run_id DESC) AS rn
    FROM run_batch AS r
    WHERE r.pipeline_run_id IN (SELECT pipeline_run_id FROM page_envelope WHERE loadable)) AS x
WHERE rn = 1
