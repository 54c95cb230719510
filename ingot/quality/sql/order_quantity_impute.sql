-- uses: typed_lines, kept_lines
WITH by_customer AS (
    SELECT customer_id, product_id, list(order_qty ORDER BY order_qty)[(count(*) + 1) // 2] AS own
    FROM kept_lines WHERE order_qty > 0 GROUP BY customer_id, product_id
), by_product AS (
    SELECT product_id, list(order_qty ORDER BY order_qty)[(count(*) + 1) // 2] AS usual
    FROM kept_lines WHERE order_qty > 0 GROUP BY product_id
)
SELECT order_id, customer_id, product_id, file_name, coalesce(own, usual) AS recommended_qty,
       CASE WHEN own IS NOT NULL THEN 'customer_product' WHEN usual IS NOT NULL THEN 'product' ELSE 'none' END AS basis
FROM typed_lines
LEFT JOIN by_customer USING (customer_id, product_id)
LEFT JOIN by_product USING (product_id)
WHERE reasons = ['order_qty']
