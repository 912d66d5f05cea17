-- Fewest legs from the busiest departure airport, by breadth-first search.
-- uses: physical_wide
WITH RECURSIVE edges AS (
    SELECT DISTINCT departure_airport_iata AS src, arrival_airport_iata AS dst FROM physical_wide
), origin AS (
    SELECT departure_airport_iata AS node FROM physical_wide GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1
), bfs(node, legs) AS (
    SELECT node, 0 FROM origin
    UNION
    SELECT e.dst, b.legs + 1 FROM bfs AS b JOIN edges AS e ON e.src = b.node
    WHERE b.legs < (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges) AS n)
)
SELECT node AS airport_iata, CAST(min(legs) AS INTEGER) AS legs FROM bfs GROUP BY node
