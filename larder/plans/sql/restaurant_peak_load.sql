-- uses: clean_orders
-- Most orders waiting for pickup at once per restaurant and day: counted at every instant an order or a day begins.
WITH waits AS (
  SELECT restaurant_id, ordered_at AS a, picked_up_at AS b FROM clean_orders WHERE picked_up_at > ordered_at
), days AS (
  SELECT restaurant_id, a, b,
    unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM waits
), instants AS (
  SELECT DISTINCT restaurant_id, CAST(day AS DATE) AS date, greatest(a, CAST(day AS TIMESTAMP)) AS moment FROM days
), counted AS (
  SELECT i.restaurant_id, i.date, i.moment, count(*) AS n
  FROM instants i JOIN waits w ON w.restaurant_id = i.restaurant_id AND w.a <= i.moment AND i.moment < w.b GROUP BY ALL
)
SELECT restaurant_id, date, n AS peak_orders, moment AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY restaurant_id, date ORDER BY n DESC, moment) = 1
