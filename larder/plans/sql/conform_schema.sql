-- Raw order extract with typed times and duration; nothing filtered.
SELECT order_id, customer_id, restaurant_id, courier_id, coupon_id,
  CASE WHEN regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(ordered_at AS TIMESTAMP) END AS ordered_at,
  CASE WHEN regexp_full_match(picked_up_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(picked_up_at AS TIMESTAMP) END AS picked_up_at,
  CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(delivered_at AS TIMESTAMP) END AS delivered_at,
  status, items_amount, delivery_fee, discount, total_amount,
  try_cast(trunc(try_cast(delivery_minutes AS DOUBLE)) AS INTEGER) AS delivery_minutes,
  note, created_at, updated_at, landing_run
FROM delivery_orders
