-- Newest state per listing over every snapshot.
-- uses: listing_snapshot
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY flight_date, flight_code, departure_airport_iata, arrival_airport_iata
                                 ORDER BY ingestion_timestamp DESC, raw_id ASC) AS rn,
           count(DISTINCT raw_id) OVER (PARTITION BY flight_date, flight_code, departure_airport_iata,
                                        arrival_airport_iata) AS snapshots
    FROM listing_snapshot
)
SELECT flight_date, flight_code, departure_airport_iata, arrival_airport_iata, flight_status, departure_estimated,
       arrival_estimated, ingestion_timestamp AS last_seen, snapshots
FROM ranked WHERE rn = 1
