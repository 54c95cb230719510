-- uses: dashboard_view
WITH grid AS (
    SELECT product_code, unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS date
    FROM dim_products
), series AS (
    SELECT product_code, date AS month_start_date,
           coalesce(sum(sold_quantity), 0)::BIGINT AS units,
           coalesce(sum(total_amount_inr), 0)::BIGINT AS revenue_inr
    FROM grid LEFT JOIN dashboard_view USING (product_code, date)
    GROUP BY ALL
)
SELECT s.*,
       (sum(s.revenue_inr) OVER (
           PARTITION BY s.product_code, year(s.month_start_date) ORDER BY s.month_start_date
       ))::BIGINT AS ytd_revenue_inr,
       p.revenue_inr AS prior_year_revenue_inr
FROM series s
LEFT JOIN series p ON p.product_code = s.product_code AND p.month_start_date = s.month_start_date - INTERVAL 1 YEAR
