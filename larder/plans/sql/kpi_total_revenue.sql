-- uses: fact_orders_full
SELECT CAST(sum(total_amount) FILTER (WHERE status <> 'CANCELLED') AS DECIMAL(20,2)) AS total_revenue
FROM fact_orders_full
