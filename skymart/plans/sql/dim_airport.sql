-- Airport dimension; the build stamp is left out of comparisons.
-- uses: stg_airports
SELECT md5(coalesce(airport_iata, airport_icao)) AS airport_key, airport_iata, airport_icao, airport_name,
       CASE WHEN timezone LIKE '+%' OR timezone LIKE '-%' THEN NULL ELSE timezone END AS timezone,
       CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM stg_airports
