-- Declared not-null columns that hold nulls.
-- uses: not_null_counts
SELECT model, column_name, violations FROM not_null_counts WHERE violations > 0
