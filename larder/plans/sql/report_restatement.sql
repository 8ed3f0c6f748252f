-- uses: clean_orders
-- Monthly figures as landed by the first run of the next month, and as known now.
WITH months AS (
  SELECT unnest(generate_series(DATE '2022-12-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS month
),
reported AS (
  SELECT m.month, o.order_id, upper(trim(o.status)) AS status, o.total_amount,
    CASE WHEN regexp_full_match(o.ordered_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      THEN try_cast(o.ordered_at AS TIMESTAMP) END AS ordered_at
  FROM months m
  JOIN delivery_orders o ON o.landing_run <= strftime(m.month + INTERVAL 1 MONTH, '%Y/%m/%d/030000')
  QUALIFY row_number() OVER (PARTITION BY m.month, o.order_id ORDER BY o.updated_at DESC, o.landing_run DESC) = 1
),
r AS (
  SELECT * FROM reported WHERE total_amount > 0 AND date_trunc('month', ordered_at) = month
),
n AS (
  SELECT date_trunc('month', ordered_at)::DATE AS month, order_id, status, total_amount FROM clean_orders WHERE ordered_at IS NOT NULL
)
SELECT coalesce(r.month, n.month) AS month, count(r.order_id) AS orders_reported, count(n.order_id) AS orders_now,
  count(*) FILTER (WHERE r.status = 'CANCELLED') AS cancelled_reported, count(*) FILTER (WHERE n.status = 'CANCELLED') AS cancelled_now,
  CAST(coalesce(sum(r.total_amount) FILTER (WHERE r.status <> 'CANCELLED'), 0) AS DECIMAL(20,2)) AS revenue_reported,
  CAST(coalesce(sum(n.total_amount) FILTER (WHERE n.status <> 'CANCELLED'), 0) AS DECIMAL(20,2)) AS revenue_now,
  count(*) FILTER (WHERE r.order_id IS NULL) AS late_orders, count(*) FILTER (WHERE n.order_id IS NULL) AS withdrawn_orders
FROM r FULL JOIN n ON r.month = n.month AND r.order_id = n.order_id
GROUP BY 1
