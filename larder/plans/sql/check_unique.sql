-- Values held by two or more rows under each uniqueness rule (latest version per key).
WITH
cat AS (SELECT * FROM categories QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY updated_at DESC, landing_run DESC) = 1),
z AS (SELECT * FROM zones QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1),
cp AS (SELECT * FROM coupons QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1),
r AS (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1),
cu AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1),
c AS (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1),
v AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, landing_run DESC) = 1)
SELECT 'categories.name' AS rule, name AS value, count(*) AS rows FROM cat WHERE name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'zones.district_city_state', district || '|' || city || '|' || state, count(*) FROM z
  WHERE district IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL GROUP BY district, city, state HAVING count(*) > 1
UNION ALL SELECT 'coupons.code', code, count(*) FROM cp WHERE code IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'restaurants.tax_id', tax_id, count(*) FROM r WHERE tax_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customers.tax_id', tax_id, count(*) FROM cu WHERE tax_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'couriers.tax_id', tax_id, count(*) FROM c WHERE tax_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customers.email_active', lower(trim(email)), count(*) FROM cu WHERE is_active AND email IS NOT NULL
  GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'payments.order_id', CAST(order_id AS VARCHAR), count(*) FROM p WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'reviews.order_id', CAST(order_id AS VARCHAR), count(*) FROM v WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
