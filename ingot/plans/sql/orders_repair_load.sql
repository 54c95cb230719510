-- uses: typed_lines, kept_lines
WITH agreed AS (
    SELECT order_id, min(customer_id) AS only_customer
    FROM typed_lines WHERE NOT list_contains(reasons, 'customer_id')
    GROUP BY order_id HAVING count(DISTINCT customer_id) = 1
), by_customer AS (
    SELECT customer_id, product_id, list(order_qty ORDER BY order_qty)[(count(*) + 1) // 2] AS own
    FROM kept_lines WHERE order_qty > 0 GROUP BY customer_id, product_id
), by_product AS (
    SELECT product_id, list(order_qty ORDER BY order_qty)[(count(*) + 1) // 2] AS usual
    FROM kept_lines WHERE order_qty > 0 GROUP BY product_id
), with_customer AS (
    SELECT * REPLACE (if(list_contains(reasons, 'customer_id'), only_customer, customer_id) AS customer_id)
    FROM typed_lines LEFT JOIN agreed USING (order_id)
    WHERE list_has_all(['customer_id', 'order_qty'], reasons)
), with_quantity AS (
    SELECT * REPLACE (if(list_contains(reasons, 'order_qty'), coalesce(own, usual), order_qty) AS order_qty)
    FROM with_customer LEFT JOIN by_customer USING (customer_id, product_id) LEFT JOIN by_product USING (product_id)
)
SELECT order_month AS date, product_code, customer_id AS customer_code, sum(order_qty)::BIGINT AS sold_quantity,
       count(*) FILTER (len(reasons) > 0) AS repaired_lines,
       coalesce(sum(order_qty) FILTER (len(reasons) > 0), 0)::BIGINT AS repaired_quantity
FROM with_quantity
WHERE customer_id IS NOT NULL AND order_qty IS NOT NULL
GROUP BY ALL
