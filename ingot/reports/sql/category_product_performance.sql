-- uses: dashboard_view
SELECT category, product, count(DISTINCT product_code) AS product_codes,
       coalesce(sum(sold_quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount_inr), 0)::BIGINT AS revenue_inr,
       revenue_inr / nullif(sum(revenue_inr) OVER (PARTITION BY category), 0) AS category_share,
       rank() OVER (PARTITION BY category ORDER BY revenue_inr DESC) AS category_rank
FROM dashboard_view
GROUP BY category, product
