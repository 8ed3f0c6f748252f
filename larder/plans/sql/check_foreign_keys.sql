-- Orphan counts of the thirteen references; children reduced to their latest version per key.
WITH
r AS (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1),
m AS (SELECT * FROM menu_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1),
a AS (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, landing_run DESC) = 1),
c AS (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1),
o AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1),
v AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, landing_run DESC) = 1)
SELECT 'restaurants.category_id' AS relation, count(*) AS orphans FROM r WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'restaurants.zone_id', count(*) FROM r WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones)
UNION ALL SELECT 'menu_items.restaurant_id', count(*) FROM m WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)
UNION ALL SELECT 'addresses.customer_id', count(*) FROM a WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'couriers.zone_id', count(*) FROM c WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones)
UNION ALL SELECT 'delivery_orders.customer_id', count(*) FROM o WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'delivery_orders.restaurant_id', count(*) FROM o WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)
UNION ALL SELECT 'delivery_orders.courier_id', count(*) FROM o WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM couriers)
UNION ALL SELECT 'delivery_orders.coupon_id', count(*) FROM o WHERE coupon_id IS NOT NULL AND coupon_id NOT IN (SELECT coupon_id FROM coupons)
UNION ALL SELECT 'order_lines.order_id', count(*) FROM l WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM delivery_orders)
UNION ALL SELECT 'order_lines.item_id', count(*) FROM l WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM menu_items)
UNION ALL SELECT 'payments.order_id', count(*) FROM p WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM delivery_orders)
UNION ALL SELECT 'reviews.order_id', count(*) FROM v WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM delivery_orders)
