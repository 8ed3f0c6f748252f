-- uses: clean_order_lines
SELECT CAST(sum(quantity) AS BIGINT) AS items_sold FROM clean_order_lines
