-- Latest version per order line.
SELECT * FROM order_lines
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landing_run DESC) = 1
