-- Order lines equal in every column but the landing run collapse into one, keeping the smallest run.
SELECT order_item_id, order_id, item_id, quantity, unit_price, subtotal, created_at, updated_at,
  min(landing_run) AS landing_run
FROM order_lines
GROUP BY ALL
