-- First and last sighting and status of every listing with a date and both airports.
-- uses: listing_snapshot
WITH snaps AS (
    SELECT DISTINCT raw_id, flight_date, flight_code, departure_airport_iata, arrival_airport_iata,
           ingestion_timestamp, flight_status
    FROM listing_snapshot
    WHERE flight_date IS NOT NULL AND departure_airport_iata IS NOT NULL AND arrival_airport_iata IS NOT NULL
)
SELECT flight_date, flight_code, departure_airport_iata, arrival_airport_iata,
       min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen, count(*) AS snapshots,
       count(DISTINCT flight_status) AS distinct_statuses,
       (array_agg(flight_status ORDER BY ingestion_timestamp ASC, raw_id ASC))[1] AS first_status,
       (array_agg(flight_status ORDER BY ingestion_timestamp DESC, raw_id DESC))[1] AS last_status
FROM snaps GROUP BY ALL
