-- uses: orders_key_dedup
SELECT date_trunc('month', order_placement_date)::DATE AS date, sha256(product_id) AS product_code,
       customer_id AS customer_code, sum(order_qty)::BIGINT AS sold_quantity, count(*) AS order_lines
FROM orders_key_dedup
GROUP BY ALL
