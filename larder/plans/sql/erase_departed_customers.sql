-- Every landed customer row, without personal data where the latest version is inactive.
WITH gone AS (
  SELECT customer_id FROM (SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, landing_run DESC) = 1)
  WHERE NOT is_active
)
SELECT customer_id, CASE WHEN g THEN NULL ELSE name END AS name, CASE WHEN g THEN NULL ELSE email END AS email,
  CASE WHEN g THEN NULL ELSE phone END AS phone, CASE WHEN g THEN NULL ELSE tax_id END AS tax_id,
  starts_on, ends_on, is_active, created_at, updated_at, landing_run
FROM (SELECT *, customer_id IN (SELECT customer_id FROM gone) AS g FROM customers)
