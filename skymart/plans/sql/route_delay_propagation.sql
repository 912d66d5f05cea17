-- How often a late arrival is followed by a late departure of the same aircraft, per airport.
-- uses: aircraft_rotations, physical_wide
-- records: tracked_flights
SELECT f.arrival_airport_iata AS airport_iata, count(*) AS rotations, count(*) FILTER (WHERE arrival_delay >= 15) AS late_arrivals,
       count(next_departure_delay) FILTER (WHERE arrival_delay >= 15) AS reported_departures,
       count(*) FILTER (WHERE arrival_delay >= 15 AND next_departure_delay >= 15) AS late_departures,
       late_departures / nullif(reported_departures, 0) AS propagation_rate
FROM aircraft_rotations r JOIN physical_wide f ON f.raw_id = r.raw_id
WHERE same_airport GROUP BY f.arrival_airport_iata
