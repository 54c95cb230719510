-- uses: kept_lines, customers_silver
SELECT customer_id, count(*) AS order_lines, sum(order_qty)::BIGINT AS units,
       min(landed_at)::DATE AS first_landed, max(landed_at)::DATE AS last_landed
FROM kept_lines
WHERE customer_id NOT IN (SELECT customer_code FROM customers_silver)
GROUP BY customer_id
