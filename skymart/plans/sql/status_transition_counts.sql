-- Status changes between consecutive snapshots of a listing.
-- uses: listing_snapshot
WITH snaps AS (
    SELECT DISTINCT raw_id, flight_date, flight_code, departure_airport_iata, arrival_airport_iata,
           ingestion_timestamp, flight_status
    FROM listing_snapshot
    WHERE flight_date IS NOT NULL AND departure_airport_iata IS NOT NULL AND arrival_airport_iata IS NOT NULL
), steps AS (
    SELECT lag(flight_status) OVER w AS from_status, flight_status AS to_status, row_number() OVER w AS n
    FROM snaps
    WINDOW w AS (PARTITION BY flight_date, flight_code, departure_airport_iata, arrival_airport_iata
                 ORDER BY ingestion_timestamp, raw_id)
)
SELECT from_status, to_status, count(*) AS transitions
FROM steps WHERE n > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL
