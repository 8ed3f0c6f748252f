-- uses: clean_couriers
-- Courier dimension keyed by courier id, with the district of the courier's zone.
SELECT CAST(row_number() OVER (ORDER BY c.courier_id) AS BIGINT) AS courier_key, c.courier_id, c.name, c.vehicle,
  z.district AS zone
FROM clean_couriers c
LEFT JOIN (SELECT * FROM zones
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1) z
  USING (zone_id)
