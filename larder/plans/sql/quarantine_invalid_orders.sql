-- Latest version of each order with the first validity rule it breaks.
SELECT order_id, reason FROM (
  SELECT order_id, CASE
    WHEN NOT coalesce(regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?'), false)
      OR try_cast(ordered_at AS TIMESTAMP) IS NULL THEN 'bad_ordered_at'
    WHEN NOT coalesce(total_amount > 0, false) THEN 'bad_total'
    WHEN NOT coalesce(upper(trim(status)) IN ('DELIVERED', 'CANCELLED', 'IN_TRANSIT', 'PREPARING'), false) THEN 'bad_status'
    WHEN customer_id NOT IN (SELECT customer_id FROM customers) OR customer_id IS NULL THEN 'unknown_customer'
    WHEN restaurant_id NOT IN (SELECT restaurant_id FROM restaurants) OR restaurant_id IS NULL THEN 'unknown_restaurant'
  END AS reason
  FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1
) WHERE reason IS NOT NULL
