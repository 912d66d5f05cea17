-- Records of every page that holds a data array, with their position.
-- uses: page_records
SELECT page_id, pipeline_run_id, position, record FROM page_records
