-- uses: ranked_lines
WITH months AS (
    SELECT DISTINCT order_month AS month, order_id, product_id FROM ranked_lines WHERE order_month IS NOT NULL
), contributions AS (
    SELECT month, order_id, product_id,
           arg_max(if(order_month = month, order_qty, 0), precedence)
               FILTER (landed_at < month + INTERVAL 1 MONTH) AS at_close,
           arg_max(if(order_month = month, order_qty, 0), precedence) AS today
    FROM months JOIN ranked_lines USING (order_id, product_id)
    GROUP BY month, order_id, product_id
)
SELECT month, product_id, coalesce(sum(at_close), 0)::BIGINT AS closed_units, sum(today)::BIGINT AS current_units,
       current_units - closed_units AS difference
FROM contributions
GROUP BY month, product_id
HAVING difference <> 0
