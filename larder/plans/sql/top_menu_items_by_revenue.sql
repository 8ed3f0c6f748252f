-- uses: clean_orders, clean_order_lines, clean_restaurants
-- Per restaurant zone, the ten items with the highest line revenue of non-cancelled orders.
WITH rev AS (
  SELECT r.zone_id, l.item_id, CAST(sum(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue
  FROM clean_order_lines l
  JOIN clean_orders o ON o.order_id = l.order_id AND o.status <> 'CANCELLED'
  JOIN clean_restaurants r ON r.restaurant_id = o.restaurant_id
  GROUP BY 1, 2
)
SELECT zone_id, rank, item_id, revenue FROM (
  SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY revenue DESC, item_id) AS INTEGER) AS rank,
    item_id, revenue FROM rev)
WHERE rank <= 10
