-- Calendar of 1,096 days from 2024-01-01.
-- uses:
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%b') AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(dayofmonth(d) AS INTEGER) AS day_of_month,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week_number, strftime(d, '%a') AS day_of_week_name,
       dayofweek(d) IN (0, 6) AS is_weekend,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
FROM (SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS d FROM range(1096) AS t(i)) AS spine
