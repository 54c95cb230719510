-- uses: checked_lines
SELECT date_trunc('month', landed_at)::DATE AS landing_month, reason, count(*) AS checked_rows,
       count(*) FILTER (list_contains(reasons, reason)) AS failed_rows,
       count(*) FILTER (reasons = [reason]) AS sole_rows,
       failed_rows / checked_rows AS failure_rate
FROM (
    SELECT *, unnest(['order_id', 'product_id', 'customer_id', 'order_qty', 'unknown_product']) AS reason
    FROM checked_lines
)
GROUP BY 1, 2
