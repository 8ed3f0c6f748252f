-- Latest version per courier with the tax id masked.
SELECT courier_id, zone_id, name, '***.***.***-' || right(tax_id, 2) AS tax_id, phone, vehicle, status,
  created_at, updated_at, landing_run
FROM couriers
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY updated_at DESC, landing_run DESC) = 1
