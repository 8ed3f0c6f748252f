-- Missing required values and too-long strings per declared column (latest version per key).
SELECT 'zones' AS table_name, 'zone_id' AS column_name, CAST(count(*) FILTER (WHERE zone_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM zones QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'zones' AS table_name, 'district' AS column_name, CAST(count(*) FILTER (WHERE district IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(district) > 100) AS BIGINT) AS too_long FROM (SELECT * FROM zones QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'zones' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) AS too_long FROM (SELECT * FROM zones QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'zones' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(state) > 2) AS BIGINT) AS too_long FROM (SELECT * FROM zones QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'zones' AS table_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(region) > 50) AS BIGINT) AS too_long FROM (SELECT * FROM zones QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'zones' AS table_name, 'delivery_fee' AS column_name, CAST(count(*) FILTER (WHERE delivery_fee IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM zones QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'zones' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM zones QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'zones' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM zones QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'categories' AS table_name, 'category_id' AS column_name, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM categories QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'categories' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(name) > 80) AS BIGINT) AS too_long FROM (SELECT * FROM categories QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'categories' AS table_name, 'description' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(description) > 255) AS BIGINT) AS too_long FROM (SELECT * FROM categories QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'categories' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM categories QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'categories' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM categories QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'coupons' AS table_name, 'coupon_id' AS column_name, CAST(count(*) FILTER (WHERE coupon_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM coupons QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'coupons' AS table_name, 'code' AS column_name, CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(code) > 20) AS BIGINT) AS too_long FROM (SELECT * FROM coupons QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'coupons' AS table_name, 'description' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(description) > 255) AS BIGINT) AS too_long FROM (SELECT * FROM coupons QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'coupons' AS table_name, 'starts_on' AS column_name, CAST(count(*) FILTER (WHERE starts_on IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM coupons QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'coupons' AS table_name, 'ends_on' AS column_name, CAST(count(*) FILTER (WHERE ends_on IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM coupons QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'coupons' AS table_name, 'is_active' AS column_name, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM coupons QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'coupons' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM coupons QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'coupons' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM coupons QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'restaurants' AS table_name, 'restaurant_id' AS column_name, CAST(count(*) FILTER (WHERE restaurant_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'restaurants' AS table_name, 'category_id' AS column_name, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'restaurants' AS table_name, 'zone_id' AS column_name, CAST(count(*) FILTER (WHERE zone_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'restaurants' AS table_name, 'trade_name' AS column_name, CAST(count(*) FILTER (WHERE trade_name IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(trade_name) > 120) AS BIGINT) AS too_long FROM (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'restaurants' AS table_name, 'legal_name' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(legal_name) > 180) AS BIGINT) AS too_long FROM (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'restaurants' AS table_name, 'tax_id' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(tax_id) > 18) AS BIGINT) AS too_long FROM (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'restaurants' AS table_name, 'commission_rate' AS column_name, CAST(count(*) FILTER (WHERE commission_rate IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'restaurants' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(status) > 20) AS BIGINT) AS too_long FROM (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'restaurants' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'restaurants' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'menu_items' AS table_name, 'item_id' AS column_name, CAST(count(*) FILTER (WHERE item_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM menu_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'menu_items' AS table_name, 'restaurant_id' AS column_name, CAST(count(*) FILTER (WHERE restaurant_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM menu_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'menu_items' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(name) > 120) AS BIGINT) AS too_long FROM (SELECT * FROM menu_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'menu_items' AS table_name, 'description' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(description) > 255) AS BIGINT) AS too_long FROM (SELECT * FROM menu_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'menu_items' AS table_name, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM menu_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'menu_items' AS table_name, 'is_available' AS column_name, CAST(count(*) FILTER (WHERE is_available IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM menu_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'menu_items' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM menu_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'menu_items' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM menu_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'customers' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(name) > 150) AS BIGINT) AS too_long FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(email) > 180) AS BIGINT) AS too_long FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'customers' AS table_name, 'phone' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(phone) > 20) AS BIGINT) AS too_long FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'customers' AS table_name, 'tax_id' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(tax_id) > 14) AS BIGINT) AS too_long FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'customers' AS table_name, 'starts_on' AS column_name, CAST(count(*) FILTER (WHERE starts_on IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'customers' AS table_name, 'is_active' AS column_name, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'customers' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'customers' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'address_id' AS column_name, CAST(count(*) FILTER (WHERE address_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'street' AS column_name, CAST(count(*) FILTER (WHERE street IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(street) > 200) AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'number' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(number) > 10) AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'district' AS column_name, CAST(count(*) FILTER (WHERE district IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(district) > 100) AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(state) > 2) AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'postcode' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(postcode) > 10) AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'unit' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(unit) > 100) AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'is_primary' AS column_name, CAST(count(*) FILTER (WHERE is_primary IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'starts_on' AS column_name, CAST(count(*) FILTER (WHERE starts_on IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'is_active' AS column_name, CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'addresses' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'couriers' AS table_name, 'courier_id' AS column_name, CAST(count(*) FILTER (WHERE courier_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'couriers' AS table_name, 'zone_id' AS column_name, CAST(count(*) FILTER (WHERE zone_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'couriers' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(name) > 150) AS BIGINT) AS too_long FROM (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'couriers' AS table_name, 'tax_id' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(tax_id) > 14) AS BIGINT) AS too_long FROM (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'couriers' AS table_name, 'phone' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(phone) > 20) AS BIGINT) AS too_long FROM (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'couriers' AS table_name, 'vehicle' AS column_name, CAST(count(*) FILTER (WHERE vehicle IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(vehicle) > 20) AS BIGINT) AS too_long FROM (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'couriers' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(status) > 20) AS BIGINT) AS too_long FROM (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'couriers' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'couriers' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'restaurant_id' AS column_name, CAST(count(*) FILTER (WHERE restaurant_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'courier_id' AS column_name, CAST(count(*) FILTER (WHERE courier_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'ordered_at' AS column_name, CAST(count(*) FILTER (WHERE ordered_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(status) > 20) AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'items_amount' AS column_name, CAST(count(*) FILTER (WHERE items_amount IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'delivery_fee' AS column_name, CAST(count(*) FILTER (WHERE delivery_fee IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'discount' AS column_name, CAST(count(*) FILTER (WHERE discount IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'note' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(note) > 255) AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'delivery_orders' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'order_lines' AS table_name, 'order_item_id' AS column_name, CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'order_lines' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'order_lines' AS table_name, 'item_id' AS column_name, CAST(count(*) FILTER (WHERE item_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'order_lines' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'order_lines' AS table_name, 'subtotal' AS column_name, CAST(count(*) FILTER (WHERE subtotal IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'order_lines' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'order_lines' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'payments' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'payments' AS table_name, 'method' AS column_name, CAST(count(*) FILTER (WHERE method IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(method) > 20) AS BIGINT) AS too_long FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'payments' AS table_name, 'payment_status' AS column_name, CAST(count(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(payment_status) > 20) AS BIGINT) AS too_long FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'payments' AS table_name, 'paid_at' AS column_name, CAST(count(*) FILTER (WHERE paid_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'payments' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'payments' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'reviews' AS table_name, 'review_id' AS column_name, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'reviews' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'reviews' AS table_name, 'comment' AS column_name, CAST(0 AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE length(comment) > 500) AS BIGINT) AS too_long FROM (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'reviews' AS table_name, 'reviewed_at' AS column_name, CAST(count(*) FILTER (WHERE reviewed_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'reviews' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, landing_run DESC) = 1)
UNION ALL SELECT 'reviews' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS too_long FROM (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, landing_run DESC) = 1)
