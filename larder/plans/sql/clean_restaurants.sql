-- Latest version per restaurant, normalised status, active only, trimmed trade name.
SELECT restaurant_id, category_id, zone_id, trim(trade_name) AS trade_name, legal_name, tax_id, commission_rate,
  upper(trim(status)) AS status, created_at, updated_at, landing_run
FROM (
  SELECT * FROM restaurants
  QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC, landing_run DESC) = 1
) WHERE upper(trim(status)) = 'ACTIVE'
