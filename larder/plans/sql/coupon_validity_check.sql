-- uses: clean_orders
-- Orders that used an unknown or inactive coupon, or one outside its validity dates.
SELECT order_id, coupon_id, reason FROM (
  SELECT o.order_id, o.coupon_id, CASE
    WHEN c.coupon_id IS NULL THEN 'unknown_coupon'
    WHEN NOT coalesce(c.is_active, false) THEN 'inactive_coupon'
    WHEN NOT (CAST(o.ordered_at AS DATE) BETWEEN c.starts_on AND c.ends_on) THEN 'outside_validity'
  END AS reason
  FROM clean_orders o
  LEFT JOIN (SELECT * FROM coupons
    QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1) c
    USING (coupon_id)
  WHERE o.coupon_id IS NOT NULL
) WHERE reason IS NOT NULL
