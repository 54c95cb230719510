-- uses: known_products
WITH mentions AS (
    SELECT trim(product_id, ' ') AS product_id, true AS ordered, file_name, landed_at::DATE AS landed_on
    FROM (SELECT DISTINCT * FROM raw_orders)
    UNION ALL
    SELECT trim(product_id, ' '), false, NULL, NULL FROM (SELECT DISTINCT * FROM raw_prices)
)
SELECT product_id, count(*) FILTER (ordered) AS order_lines, count(*) FILTER (NOT ordered) AS price_rows,
       count(DISTINCT file_name) AS files, min(landed_on) AS first_landed, max(landed_on) AS last_landed
FROM mentions ANTI JOIN known_products USING (product_id)
WHERE regexp_full_match(product_id, '\d{8}')
GROUP BY product_id
