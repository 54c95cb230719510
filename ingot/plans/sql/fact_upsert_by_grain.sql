-- uses: orders_monthly_gold
SELECT * FROM orders_monthly_gold
UNION ALL
SELECT f.* FROM fact_orders f
ANTI JOIN orders_monthly_gold g
    ON f.date IS NOT DISTINCT FROM g.date AND f.product_code = g.product_code AND f.customer_code = g.customer_code
