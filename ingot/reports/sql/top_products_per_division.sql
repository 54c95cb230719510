-- uses: dashboard_view
WITH yearly AS (
    SELECT year(date)::INT AS year, division, product_code, product, variant,
           coalesce(sum(sold_quantity), 0)::BIGINT AS units,
           coalesce(sum(total_amount_inr), 0)::BIGINT AS revenue_inr
    FROM dashboard_view
    WHERE date IS NOT NULL AND division IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
)
SELECT year, division,
       (row_number() OVER (PARTITION BY year, division ORDER BY revenue_inr DESC, product_code))::INT AS position,
       product_code, product, variant, units, revenue_inr
FROM yearly
QUALIFY position <= 5
