-- uses: fact_orders_full
-- Orders per day, Monday-started week and month, through the calendar key.
WITH d AS (
  SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM fact_orders_full
  WHERE date_key IS NOT NULL
)
SELECT 'day' AS grain, day AS period_start, count(*) AS orders FROM d GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', day) AS DATE), count(*) FROM d GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', day) AS DATE), count(*) FROM d GROUP BY 2
