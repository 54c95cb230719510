-- uses: product_versions
SELECT product_id, sha256(product_id) AS product_code, product_name, variant, category, mapped_value AS division
FROM product_versions
LEFT JOIN value_maps ON map_name = 'division' AND raw_value = category
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY category NULLS LAST, product_name NULLS LAST, variant NULLS LAST
) = 1
