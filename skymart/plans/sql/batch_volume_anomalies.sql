-- Batches much smaller than their source's median batch.
-- uses: raw_flights
WITH sizes AS (SELECT source_endpoint, batch_id, count(*) AS rows FROM raw_flights GROUP BY ALL),
medians AS (SELECT source_endpoint, CAST(median(rows) AS DOUBLE) AS source_median FROM sizes GROUP BY ALL)
SELECT s.source_endpoint, s.batch_id, s.rows, m.source_median, s.rows < m.source_median / 2 AS is_short
FROM sizes AS s JOIN medians AS m USING (source_endpoint)
