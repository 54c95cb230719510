-- uses: kept_lines
SELECT order_month AS date, product_code, customer_id AS customer_code, sum(order_qty)::BIGINT AS sold_quantity
FROM kept_lines
GROUP BY ALL
