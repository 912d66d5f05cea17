-- Consecutive legs of each aircraft.
-- uses: physical_wide
WITH legs AS (
    SELECT *, lead(raw_id) OVER w AS next_raw_id, lead(departure_airport_iata) OVER w AS next_departure,
           lead(departure_scheduled) OVER w AS next_scheduled, lead(departure_delay_minutes) OVER w AS next_delay
    FROM physical_wide
    WHERE aircraft_icao24 IS NOT NULL AND departure_scheduled IS NOT NULL AND arrival_scheduled IS NOT NULL
    WINDOW w AS (PARTITION BY aircraft_icao24 ORDER BY departure_scheduled, raw_id)
)
SELECT aircraft_icao24, raw_id, next_raw_id, next_departure = arrival_airport_iata AS same_airport,
       CAST(floor((epoch_us(next_scheduled) - epoch_us(arrival_scheduled)) / 60000000) AS BIGINT) AS turnaround_minutes,
       arrival_delay_minutes AS arrival_delay, next_delay AS next_departure_delay
FROM legs WHERE next_raw_id IS NOT NULL
