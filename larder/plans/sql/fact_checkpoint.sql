-- uses: clean_orders
SELECT 'fact_orders' AS process, max(CAST(ordered_at AS DATE)) AS last_date, max(order_id) AS last_id
FROM clean_orders HAVING count(*) > 0
