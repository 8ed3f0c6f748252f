-- uses: clean_orders
-- Monthly statement per restaurant at the commission rate in force when each order was placed.
WITH placed AS (
  SELECT order_id, restaurant_id, ordered_at, items_amount FROM clean_orders
  WHERE status = 'DELIVERED' AND ordered_at IS NOT NULL
), ranked AS (
  SELECT o.*, r.commission_rate, row_number() OVER (PARTITION BY o.order_id ORDER BY
    r.updated_at <= o.ordered_at DESC,
    CASE WHEN r.updated_at <= o.ordered_at THEN epoch_us(r.updated_at) END DESC NULLS LAST,
    r.updated_at, r.landing_run DESC) AS n
  FROM placed o JOIN restaurants r USING (restaurant_id)
), charged AS (
  SELECT *, round(CAST(items_amount * commission_rate AS DECIMAL(20,4)) * 0.01, 2) AS fee FROM ranked WHERE n = 1
)
SELECT restaurant_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS orders,
  CAST(sum(items_amount) AS DECIMAL(20,2)) AS items_amount, CAST(sum(fee) AS DECIMAL(20,2)) AS commission,
  CAST(sum(items_amount) - sum(fee) AS DECIMAL(20,2)) AS payout
FROM charged GROUP BY ALL
