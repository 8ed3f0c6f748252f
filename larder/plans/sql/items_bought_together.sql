-- uses: clean_orders, clean_order_lines
-- Pairs of items in the same order, and how far that exceeds chance.
WITH b AS (
  SELECT DISTINCT order_id, item_id FROM clean_order_lines
  WHERE quantity > 0 AND order_id IN (SELECT order_id FROM clean_orders WHERE status <> 'CANCELLED')
), s AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
p AS (
  SELECT x.item_id, y.item_id AS other_item_id, count(*) AS n
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY ALL
)
SELECT p.item_id, p.other_item_id, p.n AS orders_together, s.n AS item_orders, t.n AS other_item_orders,
  CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(s.n AS DOUBLE) * t.n) AS lift
FROM p JOIN s ON s.item_id = p.item_id JOIN s t ON t.item_id = p.other_item_id
