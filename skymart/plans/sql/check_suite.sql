-- The seventeen declared assertions with failure counts.
-- uses: check_unique, not_null_counts, check_relationships, check_accepted_values, check_fact_grain
WITH unique_tests AS (
    SELECT 'unique_' || m || '_' || c AS test_name,
           (SELECT count(*) FROM check_unique AS u WHERE u.model = m AND u.column_name = c) AS failures
    FROM (VALUES ('fact_flight', 'flight_key'), ('dim_date', 'date_key'), ('dim_airport', 'airport_key'),
                 ('dim_airline', 'airline_key'), ('dim_aircraft', 'aircraft_key')) AS t(m, c)
), all_tests AS (
    SELECT test_name, failures FROM unique_tests
    UNION ALL SELECT 'not_null_' || model || '_' || column_name, violations FROM not_null_counts
    UNION ALL SELECT 'relationships_fact_flight_date_key', coalesce(sum(orphan_rows), 0) FROM check_relationships
    UNION ALL SELECT 'accepted_values_fact_flight_flight_status', count(*) FROM check_accepted_values
    UNION ALL SELECT 'assert_no_codeshare_duplicates', count(*) FROM check_fact_grain
)
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM all_tests
