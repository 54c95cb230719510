-- uses: kept_lines
SELECT date_trunc('month', landed_at)::DATE AS landing_month, order_month,
       count(*) AS order_lines, sum(order_qty)::BIGINT AS units, count(*) FILTER (delay > 0) AS late_lines,
       avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM (SELECT *, landed_at::DATE - order_placement_date AS delay FROM kept_lines WHERE order_month IS NOT NULL)
GROUP BY ALL
