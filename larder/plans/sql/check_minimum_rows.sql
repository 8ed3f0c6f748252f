-- Thresholds on distinct keys of seven main tables.
WITH counts AS (
  SELECT 'customers' AS table_name, count(DISTINCT customer_id) AS n FROM customers
  UNION ALL SELECT 'addresses', count(DISTINCT address_id) FROM addresses
  UNION ALL SELECT 'menu_items', count(DISTINCT item_id) FROM menu_items
  UNION ALL SELECT 'delivery_orders', count(DISTINCT order_id) FROM delivery_orders
  UNION ALL SELECT 'order_lines', count(DISTINCT order_item_id) FROM order_lines
  UNION ALL SELECT 'payments', count(DISTINCT payment_id) FROM payments
  UNION ALL SELECT 'reviews', count(DISTINCT review_id) FROM reviews
), t(table_name, minimum) AS (VALUES ('customers', 10000), ('addresses', 10000), ('menu_items', 10000),
  ('delivery_orders', 10000), ('order_lines', 10000), ('payments', 10000), ('reviews', 10000), ('delivery_orders', 50000))
SELECT t.table_name, CAST(t.minimum AS BIGINT) AS minimum, CAST(c.n AS BIGINT) AS rows, c.n >= t.minimum AS ok
FROM t JOIN counts c USING (table_name)
