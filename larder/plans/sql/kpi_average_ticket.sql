-- uses: fact_orders_full
SELECT CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0) AS average_ticket FROM fact_orders_full
