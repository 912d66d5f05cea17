-- Late and future-dated snapshots per batch.
-- uses: stg_flights_wide
SELECT source_endpoint, batch_id, count_if(lag_days >= 2) AS late_rows, count_if(lag_days < -1) AS future_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT source_endpoint, batch_id,
             date_diff('day', flight_date, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE)) AS lag_days
      FROM stg_flights_wide WHERE flight_date IS NOT NULL) AS x
GROUP BY ALL HAVING count_if(lag_days >= 2) > 0 OR count_if(lag_days < -1) > 0
