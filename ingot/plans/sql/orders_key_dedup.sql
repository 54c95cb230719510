-- uses: ranked_lines
SELECT order_id, product_id, order_placement_date, customer_id, order_qty, file_name, precedence AS versions
FROM ranked_lines
QUALIFY precedence = count(*) OVER (PARTITION BY order_id, product_id)
