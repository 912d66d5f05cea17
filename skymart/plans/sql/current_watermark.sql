-- One control row per source, the latest by updated_at.
-- uses: quota_watermarks
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY updated_at DESC, usage_month DESC) AS rn
    FROM quota_watermarks) AS x
WHERE rn = 1
