-- The first snapshot per listing with a departure delay of an hour or more.
-- uses: listing_snapshot
SELECT flight_date, flight_code, departure_airport_iata, arrival_airport_iata, raw_id,
       ingestion_timestamp AS alert_time, departure_delay_minutes AS delay_minutes
FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_date, flight_code, departure_airport_iata, arrival_airport_iata
                                 ORDER BY ingestion_timestamp ASC, raw_id ASC) AS rn
    FROM listing_snapshot WHERE departure_delay_minutes >= 60) AS r
WHERE rn = 1
