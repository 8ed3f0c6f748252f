-- Values outside the code lists and ranges; tables reduced to their latest version per key.
WITH
r AS (SELECT * FROM restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1),
m AS (SELECT * FROM menu_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, landing_run DESC) = 1),
c AS (SELECT * FROM couriers QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1),
o AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1),
v AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC, landing_run DESC) = 1)
SELECT 'order_status' AS rule, count(*) FILTER (WHERE upper(trim(status)) NOT IN ('DELIVERED', 'CANCELLED', 'IN_TRANSIT', 'PREPARING')) AS violations FROM o
UNION ALL SELECT 'payment_method', count(*) FILTER (WHERE upper(trim(method)) NOT IN ('PIX', 'CARD', 'CASH')) FROM p
UNION ALL SELECT 'payment_status', count(*) FILTER (WHERE upper(trim(payment_status)) NOT IN ('APPROVED', 'PENDING', 'REFUNDED')) FROM p
UNION ALL SELECT 'restaurant_status', count(*) FILTER (WHERE upper(trim(status)) NOT IN ('ACTIVE', 'INACTIVE', 'SUSPENDED')) FROM r
UNION ALL SELECT 'courier_status', count(*) FILTER (WHERE upper(trim(status)) NOT IN ('ACTIVE', 'INACTIVE')) FROM c
UNION ALL SELECT 'courier_vehicle', count(*) FILTER (WHERE upper(trim(vehicle)) NOT IN ('MOTORBIKE', 'BICYCLE', 'CAR')) FROM c
UNION ALL SELECT 'menu_price', count(*) FILTER (WHERE price <= 0) FROM m
UNION ALL SELECT 'line_quantity', count(*) FILTER (WHERE quantity <= 0) FROM l
UNION ALL SELECT 'restaurant_rating', count(*) FILTER (WHERE restaurant_rating NOT BETWEEN 1 AND 5) FROM v
UNION ALL SELECT 'delivery_rating', count(*) FILTER (WHERE delivery_rating NOT BETWEEN 1 AND 5) FROM v
UNION ALL SELECT 'rating', count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) FROM v
