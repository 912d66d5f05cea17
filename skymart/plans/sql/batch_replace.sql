-- Rows removed and inserted per touched batch.
-- uses: raw_flights, raw_land, batch_winner
SELECT w.source_endpoint, w.batch_id,
       (SELECT count(*) FROM raw_flights AS r WHERE r.source_endpoint = w.source_endpoint AND r.batch_id = w.batch_id)
           AS rows_removed,
       (SELECT count(*) FROM raw_land AS l WHERE l.source_endpoint = w.source_endpoint AND l.batch_id = w.batch_id
                                              AND l.pipeline_run_id = w.winning_run_id) AS rows_inserted
FROM batch_winner AS w
