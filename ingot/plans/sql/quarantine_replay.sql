-- uses: typed_lines
SELECT order_month AS date, product_code, customer_id AS customer_code,
       count(*) FILTER (len(reasons) > 0) AS recovered_lines,
       (sum(order_qty) FILTER (len(reasons) > 0))::BIGINT AS recovered_quantity,
       (sum(order_qty) FILTER (len(reasons) = 0))::BIGINT AS previous_quantity,
       sum(order_qty)::BIGINT AS sold_quantity
FROM typed_lines
WHERE len(reasons) = 0 OR (reasons = ['order_id'] AND regexp_full_match(order_id, '[^ \t\n\v\f\r]{13}'))
GROUP BY ALL
HAVING recovered_lines > 0
