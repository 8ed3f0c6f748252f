-- uses: clean_orders, clean_order_lines
SELECT o.order_id, CAST(l.items AS DECIMAL(20,2)) AS items_amount,
  CAST(greatest(0, l.items + o.delivery_fee - o.discount) AS DECIMAL(20,2)) AS total_amount
FROM clean_orders o
JOIN (SELECT order_id, sum(unit_price * quantity) AS items FROM clean_order_lines GROUP BY 1) l USING (order_id)
