-- The streamed raw table equals the batch ingestion job's result.
-- uses: extraction_run
SELECT * FROM extraction_run
