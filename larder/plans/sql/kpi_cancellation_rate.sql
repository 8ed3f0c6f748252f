-- uses: fact_orders_full
SELECT 100.0 * count(*) FILTER (WHERE status = 'CANCELLED') / nullif(count(*), 0) AS cancellation_rate
FROM fact_orders_full
