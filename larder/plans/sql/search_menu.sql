-- Latest menu items whose lower-cased name contains 'combo'.
SELECT item_id, restaurant_id, name, price FROM (SELECT * FROM menu_items
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
WHERE contains(lower(name), 'combo')
