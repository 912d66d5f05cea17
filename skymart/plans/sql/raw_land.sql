-- Records of loadable pages wrapped for the raw table; ids and load time are fresh on every load.
-- uses: page_records, run_batch
SELECT CAST(NULL AS VARCHAR) AS raw_id, p.source_endpoint, r.batch_id, p.pipeline_run_id,
       CAST(NULL AS TIMESTAMPTZ) AS ingestion_timestamp, p.record AS raw_payload
FROM page_records AS p LEFT JOIN run_batch AS r ON p.pipeline_run_id = r.pipeline_run_id
WHERE p.loadable
