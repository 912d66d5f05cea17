-- Newest state per listing among snapshots loaded by 2026-05-15 00:00 UTC.
-- uses: listing_snapshot
WITH seen AS (SELECT * FROM listing_snapshot WHERE ingestion_timestamp <= TIMESTAMPTZ '2026-05-15 00:00:00+00'),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY flight_date, flight_code, departure_airport_iata, arrival_airport_iata
                                 ORDER BY ingestion_timestamp DESC, raw_id ASC) AS rn,
           count(DISTINCT raw_id) OVER (PARTITION BY flight_date, flight_code, departure_airport_iata,
                                        arrival_airport_iata) AS snapshots
    FROM seen
)
SELECT flight_date, flight_code, departure_airport_iata, arrival_airport_iata, flight_status, departure_estimated,
       arrival_estimated, ingestion_timestamp AS last_seen, snapshots
FROM ranked WHERE rn = 1
