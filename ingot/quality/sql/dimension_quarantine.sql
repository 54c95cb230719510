-- uses: known_products
WITH exported AS (
    SELECT 'customers' AS source, customer_id AS raw_id, customer_name AS first_value, city AS second_value,
           regexp_full_match(customer_id, '[ \t\n\v\f\r]*\d{1,18}[ \t\n\v\f\r]*') AS well_formed
    FROM raw_customers
    UNION
    SELECT 'products', product_id, product_name, category, regexp_full_match(product_id, ' *\d{8} *')
    FROM raw_products
    UNION
    SELECT 'prices', product_id, month, gross_price, regexp_full_match(product_id, ' *\d{8} *')
    FROM raw_prices
)
SELECT * EXCLUDE (well_formed),
       CASE WHEN raw_id IS NULL THEN 'missing_id'
            WHEN NOT well_formed THEN 'malformed_id'
            ELSE 'unknown_product' END AS reason
FROM exported
WHERE well_formed IS NOT true OR (source = 'prices' AND trim(raw_id, ' ') NOT IN (SELECT * FROM known_products))
