-- uses: clean_orders
-- Versions of couriers by zone, with the deliveries made while each was in force.
WITH daily AS (
  SELECT courier_id, zone_id, CAST(updated_at AS DATE) AS day FROM couriers
  QUALIFY row_number() OVER (PARTITION BY courier_id, CAST(updated_at AS DATE) ORDER BY updated_at DESC, landing_run DESC) = 1
), opened AS (
  SELECT * FROM daily WINDOW w AS (PARTITION BY courier_id ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR zone_id IS DISTINCT FROM lag(zone_id) OVER w
), versions AS (
  SELECT courier_id, zone_id, day AS valid_from,
    coalesce(lead(day) OVER w, DATE '9999-12-31') AS valid_to, lead(day) OVER w IS NULL AS is_current,
    row_number() OVER w = 1 AS is_first
  FROM opened WINDOW w AS (PARTITION BY courier_id ORDER BY day)
), named AS (
  SELECT zone_id, district AS zone FROM zones
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY updated_at DESC, landing_run DESC) = 1
)
SELECT v.courier_id, v.zone_id, n.zone, v.valid_from, v.valid_to, v.is_current, count(o.order_id) AS deliveries
FROM versions v LEFT JOIN named n USING (zone_id)
LEFT JOIN clean_orders o ON o.courier_id = v.courier_id AND o.status = 'DELIVERED'
  AND CAST(o.delivered_at AS DATE) < v.valid_to AND (v.is_first OR CAST(o.delivered_at AS DATE) >= v.valid_from)
GROUP BY ALL
