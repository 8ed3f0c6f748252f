-- uses: clean_payments
-- Observed (method, status) pairs keyed in code-point order.
SELECT CAST(row_number() OVER (ORDER BY method COLLATE "C" NULLS FIRST, payment_status COLLATE "C" NULLS FIRST) AS BIGINT)
  AS payment_key, method, payment_status
FROM (SELECT DISTINCT method, payment_status FROM clean_payments)
