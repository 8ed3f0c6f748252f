-- Source orders (latest version each) per trimmed, upper-cased status.
SELECT upper(trim(status)) AS status, count(*) AS orders
FROM (SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
GROUP BY 1
