-- uses: products_silver
WITH written AS (
    SELECT product_code, division, category, product_name AS product, variant FROM products_silver
    EXCEPT
    SELECT * FROM dim_products
)
SELECT if(product_code IN (SELECT product_code FROM dim_products), 'update_postimage', 'insert') AS change_type, *
FROM written
UNION ALL
SELECT 'update_preimage', * FROM dim_products SEMI JOIN written USING (product_code)
