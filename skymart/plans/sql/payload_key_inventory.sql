-- Every dotted key path of the payloads (objects only), with presence and JSON-null counts.
-- uses: raw_flights
WITH RECURSIVE walk(path, v, depth) AS (
    SELECT k, json_extract(raw_payload, '$."' || k || '"'), 1
    FROM raw_flights, unnest(json_keys(raw_payload)) AS t(k)
    UNION ALL
    SELECT w.path || '.' || k, json_extract(w.v, '$."' || k || '"'), w.depth + 1
    FROM walk AS w, unnest(json_keys(w.v)) AS t(k)
    WHERE json_type(w.v) = 'OBJECT' AND w.depth < 32
)
SELECT path AS key_path, count(*) AS rows_present, count_if(json_type(v) = 'NULL') AS rows_null,
       path IN ('flight_date', 'flight_status', 'departure.airport', 'departure.iata', 'departure.icao',
                'departure.timezone', 'departure.terminal', 'departure.gate', 'departure.delay', 'departure.scheduled',
                'departure.estimated', 'departure.actual', 'arrival.airport', 'arrival.iata', 'arrival.icao',
                'arrival.timezone', 'arrival.terminal', 'arrival.gate', 'arrival.delay', 'arrival.scheduled',
                'arrival.estimated', 'arrival.actual', 'airline.name', 'airline.iata', 'airline.icao', 'flight.number',
                'flight.iata', 'flight.icao', 'flight.codeshared.airline_name', 'flight.codeshared.airline_iata',
                'flight.codeshared.airline_icao', 'flight.codeshared.flight_number', 'aircraft.registration',
                'aircraft.icao24', 'aircraft.iata', 'aircraft.icao', 'flight.codeshared') AS is_modelled
FROM walk GROUP BY path
