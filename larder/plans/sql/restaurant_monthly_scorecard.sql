-- uses: clean_orders, clean_reviews
SELECT o.restaurant_id, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, count(*) AS orders,
  CAST(coalesce(sum(o.total_amount) FILTER (WHERE o.status <> 'CANCELLED'), 0) AS DECIMAL(20,2)) AS revenue,
  100.0 * count(*) FILTER (WHERE o.status = 'CANCELLED') / count(*) AS cancellation_rate,
  CAST(avg(o.delivery_minutes) AS DOUBLE) AS average_delivery_minutes,
  avg(CAST(r.rating AS DOUBLE)) AS average_rating
FROM clean_orders o
LEFT JOIN (SELECT * FROM clean_reviews
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_id DESC) = 1) r USING (order_id)
WHERE o.ordered_at IS NOT NULL
GROUP BY 1, 2
