-- The 100 orders with the highest ids, latest version each.
SELECT order_id, customer_id, restaurant_id, upper(trim(status)) AS status, total_amount
FROM (SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
ORDER BY order_id DESC LIMIT 100
