SELECT 'zones' AS table_name, count(*) AS rows, count(DISTINCT zone_id) AS keys FROM zones
UNION ALL SELECT 'categories', count(*), count(DISTINCT category_id) FROM categories
UNION ALL SELECT 'coupons', count(*), count(DISTINCT coupon_id) FROM coupons
UNION ALL SELECT 'restaurants', count(*), count(DISTINCT restaurant_id) FROM restaurants
UNION ALL SELECT 'menu_items', count(*), count(DISTINCT item_id) FROM menu_items
UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'addresses', count(*), count(DISTINCT address_id) FROM addresses
UNION ALL SELECT 'couriers', count(*), count(DISTINCT courier_id) FROM couriers
UNION ALL SELECT 'delivery_orders', count(*), count(DISTINCT order_id) FROM delivery_orders
UNION ALL SELECT 'order_lines', count(*), count(DISTINCT order_item_id) FROM order_lines
UNION ALL SELECT 'payments', count(*), count(DISTINCT payment_id) FROM payments
UNION ALL SELECT 'reviews', count(*), count(DISTINCT review_id) FROM reviews
