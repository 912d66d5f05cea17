-- The 41 published staging columns.
-- uses: stg_flights_wide
SELECT * EXCLUDE (source_endpoint, codeshare_is_object) FROM stg_flights_wide
