-- The outer joins give a table without rows one that is not present, so that its columns are still listed.
WITH cells AS (
    SELECT 'raw_prices' AS table_name, unnest(['product_id', 'month', 'gross_price']) AS column_name,
           unnest([product_id, month, gross_price]) AS cell, present
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS present FROM raw_prices) ON true
    UNION ALL
    SELECT 'raw_orders', unnest(['order_id', 'order_placement_date', 'customer_id', 'product_id', 'order_qty']),
           unnest([order_id, order_placement_date, customer_id, product_id, order_qty]), present
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS present FROM raw_orders) ON true
), numbered AS (
    SELECT *, CASE WHEN regexp_full_match(cell, ' *-?\d{1,18}(\.\d+)? *') THEN cell::DOUBLE END AS number FROM cells
)
SELECT table_name, column_name, count(cell) AS filled, count(present) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_values, min(cell) AS min_value, max(cell) AS max_value,
       count(number) AS numeric_values, avg(number) AS mean, stddev_samp(number - centre) AS stddev
-- Centring first keeps the deviation of long ids accurate.
FROM (SELECT *, median(number) OVER (PARTITION BY table_name, column_name) AS centre FROM numbered)
GROUP BY ALL
