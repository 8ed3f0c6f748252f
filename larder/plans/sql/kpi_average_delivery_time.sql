-- uses: fact_orders_full
SELECT CAST(avg(delivery_minutes) AS DOUBLE) AS average_delivery_minutes FROM fact_orders_full
