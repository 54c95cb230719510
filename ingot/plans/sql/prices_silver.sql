-- uses: known_products
WITH stripped AS (
    SELECT trim(product_id, ' ') AS product_id,
           replace(month, ' ', '') AS written,
           regexp_extract(trim(replace(gross_price, '-', ''), ' '), '^([0-9]{1,9})(\.[0-9]+)?$', 1) AS rupees
    FROM (SELECT DISTINCT * FROM raw_prices)
)
SELECT sha256(product_id) AS product_code, product_id,
       CASE
           WHEN contains(written, '0000') THEN NULL
           WHEN regexp_full_match(written, '\d{4}.\d\d.\d\d') THEN try_strptime(written, ['%Y-%m-%d', '%Y/%m/%d'])
           WHEN regexp_full_match(written, '\d\d.\d\d.\d{4}') THEN try_strptime(written, ['%d-%m-%Y', '%d/%m/%Y'])
       END::DATE AS month,
       coalesce(try_cast(rupees AS BIGINT), 0) AS gross_price,
       coalesce(rupees, '') = '' AS price_imputed
FROM stripped
SEMI JOIN known_products USING (product_id)
