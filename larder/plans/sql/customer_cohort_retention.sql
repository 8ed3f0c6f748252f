-- uses: clean_orders
-- Customers of each first-order month cohort who order again k months later.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month
  FROM clean_orders WHERE ordered_at IS NOT NULL
), first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY 1),
counts AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since, count(*) AS customers
  FROM active a JOIN first f USING (customer_id) GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, c.customers, s.cohort_customers,
  CAST(c.customers AS DOUBLE) / s.cohort_customers AS retention
FROM counts c JOIN sizes s USING (cohort_month)
