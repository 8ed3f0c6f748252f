-- Latest version per order, positive totals, normalised status, parsed times, filled durations.
WITH latest AS (
  SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1
), typed AS (
  SELECT order_id, customer_id, restaurant_id, courier_id, coupon_id,
    CASE WHEN regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(ordered_at AS TIMESTAMP) END AS ordered_at,
    CASE WHEN regexp_full_match(picked_up_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(picked_up_at AS TIMESTAMP) END AS picked_up_at,
    CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(delivered_at AS TIMESTAMP) END AS delivered_at,
    upper(trim(status)) AS status, items_amount, delivery_fee, discount, total_amount,
    try_cast(trunc(try_cast(delivery_minutes AS DOUBLE)) AS INTEGER) AS delivery_minutes,
    note, created_at, updated_at, landing_run
  FROM latest WHERE total_amount > 0
)
SELECT order_id, customer_id, restaurant_id, courier_id, coupon_id, ordered_at, picked_up_at, delivered_at,
  status, items_amount, delivery_fee, discount, total_amount,
  coalesce(delivery_minutes, CASE WHEN status = 'DELIVERED' THEN CAST(trunc(
    (epoch(date_trunc('second', delivered_at)) - epoch(date_trunc('second', ordered_at))) / 60) AS INTEGER) END) AS delivery_minutes,
  note, created_at, updated_at, landing_run
FROM typed
