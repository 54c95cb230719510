-- uses: customers_silver, products_silver, kept_lines
SELECT 'city' AS attribute, customer_code::VARCHAR AS entity_id, shop_name AS name, NULL::VARCHAR AS category,
       count(order_id) AS order_lines, coalesce(sum(order_qty), 0)::BIGINT AS units
FROM customers_silver LEFT JOIN kept_lines ON customer_id = customer_code
WHERE city IS NULL
GROUP BY customer_code, shop_name
UNION ALL
SELECT 'division', product_id, product_name, category, count(order_id), coalesce(sum(order_qty), 0)::BIGINT
FROM products_silver LEFT JOIN kept_lines USING (product_id)
WHERE division IS NULL
GROUP BY product_id, product_name, category
