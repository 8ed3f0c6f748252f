-- uses: fact_orders_full
SELECT CAST(avg(rating) AS DOUBLE) AS average_rating FROM fact_orders_full
