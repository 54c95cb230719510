-- uses: ranked_lines
SELECT order_month AS month, count(*) AS booked_lines, sum(order_qty)::BIGINT AS booked_units,
       count(*) FILTER (stands) AS standing_lines, sum(if(stands, order_qty, 0))::BIGINT AS standing_units,
       sum(if(stands, 0, order_qty))::BIGINT AS superseded_units,
       superseded_units / nullif(booked_units, 0) AS superseded_share
FROM (SELECT *, precedence = count(*) OVER (PARTITION BY order_id, product_id) AS stands FROM ranked_lines)
GROUP BY order_month
