-- uses: dashboard_view, orders_monthly_gold, price_latest_per_product
WITH sales AS (
    SELECT date, false AS acquired, sold_quantity, total_amount_inr AS worth
    FROM dashboard_view WHERE channel IS DISTINCT FROM 'Acquisition'
    UNION ALL
    SELECT date, true, sold_quantity, sold_quantity * price_inr
    FROM orders_monthly_gold g
    LEFT JOIN price_latest_per_product p ON p.product_code = g.product_code AND p.year = year(g.date)
)
SELECT date_trunc('month', date)::DATE AS month,
       coalesce(sum(sold_quantity) FILTER (NOT acquired), 0)::BIGINT AS parent_units,
       coalesce(sum(worth) FILTER (NOT acquired), 0)::BIGINT AS parent_revenue_inr,
       coalesce(sum(sold_quantity) FILTER (acquired), 0)::BIGINT AS acquired_units,
       coalesce(sum(worth) FILTER (acquired), 0)::BIGINT AS acquired_revenue_inr,
       acquired_revenue_inr / nullif(parent_revenue_inr + acquired_revenue_inr, 0) AS acquired_share
FROM sales
WHERE date IS NOT NULL
GROUP BY 1
