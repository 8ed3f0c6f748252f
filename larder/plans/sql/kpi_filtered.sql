-- uses: fact_orders_full, dim_restaurant_initial, dim_payment
-- Headline KPIs for the slice: first half of 2024, zone 'Centro', PIX, delivered or cancelled.
WITH s AS (
  SELECT f.* FROM fact_orders_full f
  JOIN dim_restaurant_initial r USING (restaurant_key)
  JOIN dim_payment p USING (payment_key)
  WHERE f.date_key BETWEEN 20240101 AND 20240630 AND r.zone = 'Centro' AND p.method = 'PIX'
    AND f.status IN ('DELIVERED', 'CANCELLED')
)
SELECT count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
  CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0) AS average_ticket,
  100.0 * count(*) FILTER (WHERE status = 'CANCELLED') / nullif(count(*), 0) AS cancellation_rate,
  CAST(avg(delivery_minutes) AS DOUBLE) AS average_delivery_minutes, CAST(avg(rating) AS DOUBLE) AS average_rating
FROM s
