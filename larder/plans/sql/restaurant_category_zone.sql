-- uses: clean_restaurants
-- Cleaned restaurants with category name and zone district and city (latest versions).
SELECT r.restaurant_id, r.trade_name, c.name AS category, z.district AS zone, z.city, r.commission_rate
FROM clean_restaurants r
LEFT JOIN (SELECT * FROM categories
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY updated_at DESC, landing_run DESC) = 1) c
  USING (category_id)
LEFT JOIN (SELECT * FROM zones
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1) z
  USING (zone_id)
