-- uses: customer_versions, product_versions, prices_silver
SELECT * FROM (
    SELECT 'customers' AS source, customer_code::VARCHAR AS merge_key, count(DISTINCT (shop_name, city)) AS versions
    FROM customer_versions GROUP BY customer_code
    UNION ALL
    SELECT 'products', product_id, count(DISTINCT (product_name, variant, category))
    FROM product_versions GROUP BY product_id
    UNION ALL
    SELECT 'prices', product_id || '|' || month, count(DISTINCT gross_price)
    FROM prices_silver WHERE month IS NOT NULL GROUP BY product_id, month
)
WHERE versions > 1
