-- uses: clean_customers, clean_addresses
-- Cleaned customers with the city, state and district of their latest primary address.
SELECT c.customer_id, c.name, a.city, a.state, a.district
FROM clean_customers c
LEFT JOIN (
  SELECT * FROM clean_addresses WHERE is_primary
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY starts_on DESC, address_id DESC) = 1
) a USING (customer_id)
