-- uses: clean_orders, clean_reviews
SELECT o.courier_id, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, count(*) AS delivered_orders,
  CAST(avg(o.delivery_minutes) AS DOUBLE) AS average_delivery_minutes,
  avg(CAST(r.delivery_rating AS DOUBLE)) AS average_delivery_rating
FROM clean_orders o
LEFT JOIN (SELECT * FROM clean_reviews
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_id DESC) = 1) r USING (order_id)
WHERE o.status = 'DELIVERED' AND o.courier_id IS NOT NULL AND o.ordered_at IS NOT NULL
GROUP BY 1, 2
