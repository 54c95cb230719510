-- The silver order lines numbered per key, so that the one that stands has the highest precedence.
-- uses: kept_lines
SELECT *, row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY landed_at, file_name, order_qty, order_placement_date NULLS FIRST, customer_id
) AS precedence
FROM kept_lines
