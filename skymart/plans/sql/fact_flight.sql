-- Flight fact with hashed keys and four left lookups; the build stamp is left out of comparisons.
-- uses: fact_grain, dim_airport, dim_airline, dim_aircraft
SELECT
    md5(coalesce(CAST(g.flight_date AS VARCHAR), '') || '|' || coalesce(coalesce(g.flight_icao, g.flight_iata), '')
        || '|' || coalesce(g.departure_airport_iata, '') || '|' || coalesce(g.arrival_airport_iata, '')) AS flight_key,
    CAST(strftime(g.flight_date, '%Y%m%d') AS INTEGER) AS date_key,
    dep.airport_key AS departure_airport_key, arr.airport_key AS arrival_airport_key,
    al.airline_key, ac.aircraft_key,
    g.flight_number, g.flight_iata, g.flight_icao, g.flight_status, g.is_codeshare, g.codeshare_airline_name,
    g.codeshare_flight_number,
    g.departure_scheduled, g.departure_estimated, g.departure_actual, g.departure_delay_minutes,
    g.departure_terminal, g.departure_gate,
    g.arrival_scheduled, g.arrival_estimated, g.arrival_actual, g.arrival_delay_minutes, g.arrival_terminal,
    g.arrival_gate,
    g.raw_id, g.batch_id, g.ingestion_timestamp, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM fact_grain AS g
LEFT JOIN dim_airport AS dep ON g.departure_airport_iata = dep.airport_iata
LEFT JOIN dim_airport AS arr ON g.arrival_airport_iata = arr.airport_iata
LEFT JOIN dim_airline AS al ON coalesce(g.airline_iata, g.airline_icao) = coalesce(al.airline_iata, al.airline_icao)
LEFT JOIN dim_aircraft AS ac ON g.aircraft_icao24 = ac.aircraft_icao24
