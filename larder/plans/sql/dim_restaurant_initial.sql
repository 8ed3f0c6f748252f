-- uses: restaurant_category_zone
-- First load of the restaurant dimension on 2026-06-11.
SELECT CAST(row_number() OVER (ORDER BY restaurant_id) AS BIGINT) AS restaurant_key, restaurant_id, trade_name,
  category, zone, city, commission_rate, DATE '2026-06-11' AS valid_from, DATE '9999-12-31' AS valid_to,
  true AS is_current
FROM restaurant_category_zone
