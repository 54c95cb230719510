-- uses: orders_monthly_gold
WITH met AS (
    SELECT g.date, g.sold_quantity, coalesce(sum(f.sold_quantity), 0) AS stored_quantity,
           CASE WHEN count(f.product_code) = 0 THEN 'new'
                WHEN list_contains(list(f.sold_quantity), g.sold_quantity) THEN 'present'
                ELSE 'rival' END AS outcome
    FROM orders_monthly_gold g
    LEFT JOIN fact_orders f
        ON f.date IS NOT DISTINCT FROM g.date AND f.product_code = g.product_code AND f.customer_code = g.customer_code
    GROUP BY g.date, g.product_code, g.customer_code, g.sold_quantity
)
SELECT date, outcome, count(*) AS totals, sum(sold_quantity)::BIGINT AS units,
       sum(stored_quantity)::BIGINT AS stored_units
FROM met
GROUP BY date, outcome
