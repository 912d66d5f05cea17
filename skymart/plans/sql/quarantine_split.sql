-- Raw rows that fail a rule, with the codes of all failed rules in rule order.
-- uses: raw_flights
WITH texts AS (
    SELECT raw_id, batch_id, json_extract_string(raw_payload, '$.flight_date') AS flight_date,
           json_extract_string(raw_payload, '$.departure.iata') AS origin, json_extract_string(raw_payload, '$.arrival.iata') AS destination,
           json_extract_string(raw_payload, ['$.departure.delay', '$.arrival.delay']) AS delays,
           json_extract_string(raw_payload, ['$.departure.scheduled', '$.departure.estimated', '$.departure.actual',
                                             '$.arrival.scheduled', '$.arrival.estimated', '$.arrival.actual']) AS times
    FROM raw_flights
), judged AS (
    SELECT raw_id, batch_id, list_filter([
        CASE WHEN flight_date IS NULL THEN 'missing_flight_date' END,
        CASE WHEN flight_date IS NOT NULL AND (NOT regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                               OR try_cast(flight_date AS DATE) IS NULL) THEN 'bad_flight_date' END,
        CASE WHEN origin IS NULL THEN 'missing_departure_airport' END,
        CASE WHEN destination IS NULL THEN 'missing_arrival_airport' END,
        CASE WHEN len(list_filter(delays, lambda d: d IS NOT NULL AND try_cast(d AS DOUBLE) IS NULL)) > 0 THEN 'bad_delay' END,
        CASE WHEN len(list_filter(times, lambda t: t IS NOT NULL AND try_cast(t AS TIMESTAMPTZ) IS NULL)) > 0 THEN 'bad_timestamp' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM texts
)
SELECT raw_id, batch_id, reasons FROM judged WHERE len(reasons) > 0
