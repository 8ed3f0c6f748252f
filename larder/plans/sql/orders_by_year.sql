-- Source orders (latest version each) per year of their parsed order time.
SELECT CAST(year(CASE WHEN regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
  THEN try_cast(ordered_at AS TIMESTAMP) END) AS INTEGER) AS year, count(*) AS orders
FROM (SELECT * FROM delivery_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landing_run DESC) = 1)
GROUP BY 1
