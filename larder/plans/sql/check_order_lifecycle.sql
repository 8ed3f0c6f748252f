-- uses: clean_orders, clean_reviews
SELECT 'not_started_has_times' AS rule, count(*) FILTER (WHERE status IN ('PREPARING', 'CANCELLED')
  AND (picked_up_at IS NOT NULL OR delivered_at IS NOT NULL)) AS violations FROM clean_orders
UNION ALL SELECT 'in_transit_times', count(*) FILTER (WHERE status = 'IN_TRANSIT'
  AND (picked_up_at IS NULL OR delivered_at IS NOT NULL)) FROM clean_orders
UNION ALL SELECT 'delivered_times', count(*) FILTER (WHERE status = 'DELIVERED'
  AND (picked_up_at IS NULL OR delivered_at IS NULL)) FROM clean_orders
UNION ALL SELECT 'review_not_delivered', count(*) FROM clean_reviews r
  WHERE r.order_id IN (SELECT order_id FROM clean_orders WHERE status <> 'DELIVERED')
