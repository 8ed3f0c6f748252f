-- Latest version per payment, positive amounts only, normalised method and status.
SELECT payment_id, order_id, upper(trim(method)) AS method, upper(trim(payment_status)) AS payment_status,
  amount, paid_at, created_at, updated_at, landing_run
FROM (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, landing_run DESC) = 1
) WHERE amount > 0
