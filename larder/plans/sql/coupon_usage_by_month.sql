-- uses: clean_orders
-- Orders, revenue and discount per normalised coupon code and month of ordering.
SELECT upper(trim(c.code)) AS code, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, count(*) AS orders,
  CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue, CAST(sum(o.discount) AS DECIMAL(20,2)) AS discount
FROM clean_orders o
LEFT JOIN (SELECT * FROM coupons
  QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1) c
  USING (coupon_id)
WHERE o.coupon_id IS NOT NULL AND o.ordered_at IS NOT NULL
GROUP BY 1, 2
