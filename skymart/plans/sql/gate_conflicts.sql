-- Pairs of physical flights at one departure gate less than 30 minutes apart.
-- uses: physical_wide
WITH f AS (
    SELECT departure_airport_iata AS airport_iata, departure_terminal AS terminal, departure_gate AS gate, raw_id,
           departure_scheduled AS at
    FROM physical_wide
    WHERE departure_terminal IS NOT NULL AND departure_gate IS NOT NULL AND departure_scheduled IS NOT NULL
)
SELECT a.airport_iata, a.terminal, a.gate, a.raw_id AS raw_id_a, b.raw_id AS raw_id_b,
       CAST(floor(abs(epoch_us(b.at) - epoch_us(a.at)) / 60000000) AS BIGINT) AS minutes_apart
FROM f AS a JOIN f AS b
  ON a.airport_iata = b.airport_iata AND a.terminal = b.terminal AND a.gate = b.gate AND a.raw_id < b.raw_id
 AND abs(epoch_us(b.at) - epoch_us(a.at)) < 1800000000
