-- uses: kept_lines
WITH gaps AS (
    SELECT customer_id, order_id, order_placement_date AS day,
           nullif(day - lag(day) OVER (PARTITION BY customer_id ORDER BY day), 0) AS gap
    FROM kept_lines
    WHERE order_placement_date <= DATE '2025-11-30'
)
SELECT customer_id, count(DISTINCT order_id) AS order_count, count(DISTINCT day) AS order_days,
       max(day) AS last_order, avg(gap) AS mean_gap_days, max(gap)::INT AS longest_gap_days,
       (DATE '2025-11-30' - last_order)::INT AS quiet_days,
       coalesce(quiet_days > longest_gap_days, false) AS overdue
FROM gaps
GROUP BY customer_id
