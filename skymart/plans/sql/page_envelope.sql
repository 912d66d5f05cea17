-- Each page with its parse status, data array and loadability.
-- uses: api_pages
SELECT *, parse_ok AND http_status = 200 AND data IS NOT NULL AS loadable
FROM (
    SELECT *, CASE WHEN parse_ok AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END AS data
    FROM (
        SELECT *, coalesce(body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT', false) AS parse_ok
        FROM api_pages) AS p) AS q
