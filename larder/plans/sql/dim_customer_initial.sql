-- uses: customer_primary_address
-- First load of the customer dimension on 2026-06-11.
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id, name, city, state,
  district, DATE '2026-06-11' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM customer_primary_address
