-- The raw table after landing: touched batches hold their latest run's records, others are unchanged.
-- uses: raw_flights, raw_land, batch_winner
SELECT raw_id, source_endpoint, batch_id, pipeline_run_id, ingestion_timestamp, raw_payload
FROM raw_flights AS r
WHERE NOT EXISTS (SELECT 1 FROM batch_winner AS w
                  WHERE w.source_endpoint = r.source_endpoint AND w.batch_id = r.batch_id)
UNION ALL
SELECT l.raw_id, l.source_endpoint, l.batch_id, l.pipeline_run_id, l.ingestion_timestamp, l.raw_payload
FROM raw_land AS l JOIN batch_winner AS w
  ON w.source_endpoint = l.source_endpoint AND w.batch_id = l.batch_id AND w.winning_run_id = l.pipeline_run_id
