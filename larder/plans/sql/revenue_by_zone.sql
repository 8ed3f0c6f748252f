-- uses: fact_orders_full, dim_restaurant_initial
SELECT r.zone, r.city, count(*) AS orders, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_orders_full f LEFT JOIN dim_restaurant_initial r USING (restaurant_key)
GROUP BY 1, 2
