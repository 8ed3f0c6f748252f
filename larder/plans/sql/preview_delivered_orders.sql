-- uses: clean_orders, clean_reviews
-- The first 50 delivered orders by id with the rating of their latest review.
SELECT o.order_id, o.ordered_at, o.total_amount, r.rating
FROM (SELECT * FROM clean_orders WHERE status = 'DELIVERED' ORDER BY order_id LIMIT 50) o
LEFT JOIN (SELECT * FROM clean_reviews
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_id DESC) = 1) r USING (order_id)
