-- One row per element of every page's data array.
-- uses: page_envelope
SELECT e.page_id, e.pipeline_run_id, e.source_endpoint, e.loadable, CAST(i AS INTEGER) AS position,
       json_extract(e.data, '$[' || i || ']')::VARCHAR AS record
FROM page_envelope AS e, range(CAST(json_array_length(e.data) AS BIGINT)) AS t(i)
WHERE e.data IS NOT NULL
