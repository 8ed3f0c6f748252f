-- uses: clean_orders, clean_payments
-- Orders whose payments are missing, repeated, in the wrong state or of the wrong amount.
WITH p AS (
  SELECT order_id, count(*) AS n, sum(amount) AS paid, min(payment_status) AS state FROM clean_payments GROUP BY order_id
), judged AS (
  SELECT coalesce(o.order_id, p.order_id) AS order_id,
    CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN p.order_id IS NULL THEN 'no_payment'
      WHEN n > 1 THEN 'several_payments'
      WHEN (o.status = 'CANCELLED' AND state <> 'REFUNDED') OR (o.status <> 'CANCELLED' AND state <> 'APPROVED')
        THEN 'wrong_status'
      WHEN paid <> o.total_amount THEN 'wrong_amount' END AS finding,
    o.total_amount AS order_total, coalesce(n, 0) AS payments, CAST(coalesce(paid, 0) AS DECIMAL(20,2)) AS paid
  FROM clean_orders o FULL JOIN p ON o.order_id = p.order_id
)
SELECT * FROM judged WHERE finding IS NOT NULL
