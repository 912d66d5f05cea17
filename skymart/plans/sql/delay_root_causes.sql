-- Chains of legs over which an aircraft carried a delay along, followed from leg to leg.
-- uses: aircraft_rotations, physical_wide
-- records: tracked_flights
WITH RECURSIVE passed AS (
    SELECT r.*, least(arrival_delay, next_departure_delay) AS minutes FROM aircraft_rotations r
    WHERE same_airport AND arrival_delay >= 15 AND next_departure_delay >= 15 AND turnaround_minutes <= 360
),
chain AS (
    SELECT aircraft_icao24, raw_id AS first_raw_id, next_raw_id AS last_raw_id, 1 AS legs, minutes
    FROM passed WHERE raw_id NOT IN (SELECT next_raw_id FROM passed)
    UNION ALL
    SELECT c.aircraft_icao24, c.first_raw_id, p.next_raw_id, c.legs + 1, c.minutes + p.minutes
    FROM chain c JOIN passed p ON p.raw_id = c.last_raw_id AND p.aircraft_icao24 = c.aircraft_icao24
)
SELECT c.aircraft_icao24, first_raw_id, arg_max(last_raw_id, legs) AS last_raw_id, any_value(f.departure_airport_iata) AS root_airport_iata,
       any_value(f.departure_scheduled) AS started_at, max(legs) AS delayed_legs, max(minutes) AS carried_minutes
FROM chain c JOIN physical_wide f ON f.raw_id = first_raw_id AND f.aircraft_icao24 = c.aircraft_icao24
GROUP BY c.aircraft_icao24, first_raw_id
