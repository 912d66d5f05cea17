-- Known source defects per landed batch.
-- uses: raw_flights
SELECT source_endpoint, batch_id, count(*) AS rows,
       count_if(json_extract_string(raw_payload, '$.airline.name') = 'empty') AS sentinel_name,
       count_if(json_extract_string(raw_payload, '$.flight_status') IS NULL) AS null_status,
       count_if(json_extract_string(raw_payload, '$.departure.timezone') LIKE '+%'
             OR json_extract_string(raw_payload, '$.departure.timezone') LIKE '-%'
             OR json_extract_string(raw_payload, '$.arrival.timezone') LIKE '+%'
             OR json_extract_string(raw_payload, '$.arrival.timezone') LIKE '-%') AS offset_zone,
       count_if(json_type(json_extract(raw_payload, '$.flight.codeshared')) = 'OBJECT') AS codeshare_listing,
       count_if(try_cast(json_extract_string(raw_payload, '$.arrival.scheduled') AS TIMESTAMPTZ)
              < try_cast(json_extract_string(raw_payload, '$.departure.scheduled') AS TIMESTAMPTZ))
           AS arrival_before_departure,
       count_if(json_extract(raw_payload, '$.aircraft') IS NULL
             OR json_type(json_extract(raw_payload, '$.aircraft')) = 'NULL') AS missing_aircraft
FROM raw_flights
GROUP BY source_endpoint, batch_id
