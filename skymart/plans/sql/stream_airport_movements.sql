-- Records and listings per departure airport and UTC hour of loading.
-- uses: listing_snapshot
SELECT departure_airport_iata, CAST(date_trunc('hour', ingestion_timestamp AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       count(DISTINCT raw_id) AS records, count(DISTINCT flight_code) AS listings
FROM listing_snapshot GROUP BY ALL
