-- Staged flights computed straight from the JSON text, one row per raw row.
-- uses: raw_flights
SELECT
    raw_id, batch_id, pipeline_run_id, ingestion_timestamp,
    CASE WHEN regexp_full_match(json_extract_string(raw_payload, '$.flight_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(json_extract_string(raw_payload, '$.flight_date') AS DATE) END AS flight_date,
    json_extract_string(raw_payload, '$.flight_status') AS flight_status,
    json_extract_string(raw_payload, '$.departure.airport') AS departure_airport_name,
    json_extract_string(raw_payload, '$.departure.iata') AS departure_airport_iata,
    json_extract_string(raw_payload, '$.departure.icao') AS departure_airport_icao,
    json_extract_string(raw_payload, '$.departure.timezone') AS departure_timezone,
    json_extract_string(raw_payload, '$.departure.terminal') AS departure_terminal,
    json_extract_string(raw_payload, '$.departure.gate') AS departure_gate,
    CAST(round(try_cast(json_extract_string(raw_payload, '$.departure.delay') AS DECIMAL(38, 6))) AS BIGINT) AS departure_delay_minutes,
    try_cast(json_extract_string(raw_payload, '$.departure.scheduled') AS TIMESTAMPTZ) AS departure_scheduled,
    try_cast(json_extract_string(raw_payload, '$.departure.estimated') AS TIMESTAMPTZ) AS departure_estimated,
    try_cast(json_extract_string(raw_payload, '$.departure.actual') AS TIMESTAMPTZ) AS departure_actual,
    json_extract_string(raw_payload, '$.arrival.airport') AS arrival_airport_name,
    json_extract_string(raw_payload, '$.arrival.iata') AS arrival_airport_iata,
    json_extract_string(raw_payload, '$.arrival.icao') AS arrival_airport_icao,
    json_extract_string(raw_payload, '$.arrival.timezone') AS arrival_timezone,
    json_extract_string(raw_payload, '$.arrival.terminal') AS arrival_terminal,
    json_extract_string(raw_payload, '$.arrival.gate') AS arrival_gate,
    CAST(round(try_cast(json_extract_string(raw_payload, '$.arrival.delay') AS DECIMAL(38, 6))) AS BIGINT) AS arrival_delay_minutes,
    try_cast(json_extract_string(raw_payload, '$.arrival.scheduled') AS TIMESTAMPTZ) AS arrival_scheduled,
    try_cast(json_extract_string(raw_payload, '$.arrival.estimated') AS TIMESTAMPTZ) AS arrival_estimated,
    try_cast(json_extract_string(raw_payload, '$.arrival.actual') AS TIMESTAMPTZ) AS arrival_actual,
    nullif(json_extract_string(raw_payload, '$.airline.name'), 'empty') AS airline_name,
    json_extract_string(raw_payload, '$.airline.iata') AS airline_iata,
    json_extract_string(raw_payload, '$.airline.icao') AS airline_icao,
    json_extract_string(raw_payload, '$.flight.number') AS flight_number,
    json_extract_string(raw_payload, '$.flight.iata') AS flight_iata,
    json_extract_string(raw_payload, '$.flight.icao') AS flight_icao,
    json_extract_string(raw_payload, '$.flight.codeshared.airline_name') AS codeshare_airline_name,
    json_extract_string(raw_payload, '$.flight.codeshared.airline_iata') AS codeshare_airline_iata,
    json_extract_string(raw_payload, '$.flight.codeshared.airline_icao') AS codeshare_airline_icao,
    json_extract_string(raw_payload, '$.flight.codeshared.flight_number') AS codeshare_flight_number,
    json_extract(raw_payload, '$.flight.codeshared') IS NOT NULL AS is_codeshare,
    json_extract_string(raw_payload, '$.aircraft.registration') AS aircraft_registration,
    json_extract_string(raw_payload, '$.aircraft.icao24') AS aircraft_icao24,
    json_extract_string(raw_payload, '$.aircraft.iata') AS aircraft_type_iata,
    json_extract_string(raw_payload, '$.aircraft.icao') AS aircraft_type_icao,
    source_endpoint,
    coalesce(json_type(json_extract(raw_payload, '$.flight.codeshared')) = 'OBJECT', false) AS codeshare_is_object
FROM raw_flights
