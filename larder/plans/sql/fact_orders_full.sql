-- uses: clean_orders, clean_payments, clean_reviews, dim_customer_initial, dim_restaurant_initial, dim_courier, dim_payment
-- Order fact of the full load on 2026-06-11.
SELECT CAST(row_number() OVER (ORDER BY o.order_id) AS BIGINT) AS order_key, o.order_id,
  CASE WHEN CAST(o.ordered_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
    THEN CAST(strftime(o.ordered_at, '%Y%m%d') AS BIGINT) END AS date_key,
  dc.customer_key, dr.restaurant_key, co.courier_key, dp.payment_key,
  o.items_amount, o.delivery_fee, o.discount, o.total_amount, o.delivery_minutes, o.status, rv.rating
FROM clean_orders o
LEFT JOIN (SELECT * FROM clean_payments
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_id DESC) = 1) p USING (order_id)
LEFT JOIN (SELECT * FROM clean_reviews
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_id DESC) = 1) rv USING (order_id)
LEFT JOIN dim_payment dp ON dp.method = p.method AND dp.payment_status = p.payment_status
LEFT JOIN (SELECT * FROM dim_customer_initial WHERE is_current) dc ON dc.customer_id = o.customer_id
LEFT JOIN (SELECT * FROM dim_restaurant_initial WHERE is_current) dr ON dr.restaurant_id = o.restaurant_id
LEFT JOIN dim_courier co ON co.courier_id = o.courier_id
