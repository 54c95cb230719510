-- The well-formed ids of the product export.
SELECT DISTINCT trim(product_id, ' ') AS product_id
FROM raw_products
WHERE regexp_full_match(trim(product_id, ' '), '[0-9]{8}')
