-- Unloadable pages with the first reason that applies.
-- uses: page_envelope
SELECT page_id, pipeline_run_id, source_endpoint, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' WHEN body IS NULL THEN 'no_body'
            WHEN NOT parse_ok THEN 'bad_json' ELSE 'no_data' END AS reason
FROM page_envelope WHERE NOT loadable
