-- uses: clean_orders, order_totals
SELECT o.order_id, CAST(coalesce(t.items_amount, o.items_amount) AS DECIMAL(20,2)) AS items_amount,
  CAST(CASE WHEN t.order_id IS NOT NULL THEN t.total_amount ELSE o.total_amount END AS DECIMAL(20,2)) AS total_amount,
  t.order_id IS NOT NULL AND (t.items_amount IS DISTINCT FROM o.items_amount
    OR t.total_amount IS DISTINCT FROM o.total_amount) AS updated
FROM clean_orders o LEFT JOIN order_totals t USING (order_id)
