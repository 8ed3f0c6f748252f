-- uses: fact_orders_full, clean_orders, dim_restaurant_initial, dim_payment
-- Figures for every combination of month, zone, payment method and status, with all subtotals.
WITH s AS (
  SELECT date_trunc('month', o.ordered_at)::DATE AS month, r.zone, r.city, p.method, f.status, o.customer_id,
    f.total_amount, f.delivery_minutes, f.rating
  FROM fact_orders_full f
  JOIN clean_orders o USING (order_id)
  LEFT JOIN dim_restaurant_initial r ON r.restaurant_key = f.restaurant_key
  LEFT JOIN dim_payment p ON p.payment_key = f.payment_key
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 1 THEN 'month' END, CASE WHEN grouping(zone) = 1 THEN 'zone' END,
    CASE WHEN grouping(method) = 1 THEN 'method' END, CASE WHEN grouping(status) = 1 THEN 'status' END) AS summed,
  month, zone, city, method, status, count(*) AS orders, count(DISTINCT customer_id) AS customers,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
  CAST(avg(delivery_minutes) AS DOUBLE) AS average_delivery_minutes, CAST(avg(rating) AS DOUBLE) AS average_rating
FROM s
GROUP BY CUBE (month, (zone, city), method, status)
