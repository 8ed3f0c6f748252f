-- Latest version per customer, active only, trimmed name, normalised email, masked tax id.
SELECT customer_id, trim(name) AS name, lower(trim(email)) AS email, phone,
  '***.***.***-' || right(tax_id, 2) AS tax_id, starts_on, ends_on, is_active, created_at, updated_at, landing_run
FROM (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1
) WHERE is_active
