-- uses: dashboard_view
WITH quarters AS (
    SELECT year_quarter, date_trunc('quarter', date) AS first_day,
           coalesce(sum(sold_quantity), 0)::BIGINT AS units,
           coalesce(sum(total_amount_inr), 0)::BIGINT AS revenue_inr,
           count(DISTINCT customer_code) AS customers
    FROM dashboard_view
    WHERE year_quarter IS NOT NULL
    GROUP BY ALL
)
SELECT q.* EXCLUDE (first_day), p.revenue_inr AS previous_revenue_inr,
       (q.revenue_inr - p.revenue_inr) / nullif(p.revenue_inr, 0) AS growth
FROM quarters q
LEFT JOIN quarters p ON p.first_day = q.first_day - INTERVAL 3 MONTH
