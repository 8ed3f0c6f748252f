-- uses: exclude_blocked_menu_items
SELECT restaurant_id, position, item_id, name FROM (
  SELECT e.restaurant_id, CAST(row_number() OVER (PARTITION BY e.restaurant_id ORDER BY e.item_id) AS INTEGER) AS position,
    e.item_id, e.name
  FROM exclude_blocked_menu_items e
  JOIN (SELECT * FROM menu_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1) m
    ON m.item_id = e.item_id AND m.is_available)
WHERE position <= 20
