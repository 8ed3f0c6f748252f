-- uses: fact_orders_full
SELECT CAST(count(*) FILTER (WHERE status = 'DELIVERED') AS BIGINT) AS delivered_orders FROM fact_orders_full
