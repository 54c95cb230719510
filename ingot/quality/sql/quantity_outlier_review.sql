-- uses: kept_lines
WITH typical AS (
    SELECT product_id, list(order_qty ORDER BY order_qty)[(count(*) + 1) // 2] AS typical_qty
    FROM kept_lines WHERE order_qty > 0 GROUP BY product_id
)
SELECT order_id, product_id, customer_id, file_name, order_qty, typical_qty,
       if(order_qty <= 0, 'not_positive', 'too_large') AS reason
FROM kept_lines LEFT JOIN typical USING (product_id)
WHERE order_qty <= 0 OR order_qty > 20 * typical_qty
