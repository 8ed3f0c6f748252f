-- Latest menu items whose lower-cased name mentions no blocked ingredient word.
SELECT item_id, restaurant_id, name FROM (SELECT * FROM menu_items
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
WHERE NOT (contains(lower(name), 'porco') OR contains(lower(name), 'suíno') OR contains(lower(name), 'suino')
  OR contains(lower(name), 'fígado') OR contains(lower(name), 'figado') OR contains(lower(name), 'coração')
  OR contains(lower(name), 'coracao') OR contains(lower(name), 'coração de galinha'))
