-- uses: dashboard_view
SELECT date_trunc('month', date)::DATE AS month, division, count(*) AS fact_rows,
       coalesce(sum(sold_quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount_inr), 0)::BIGINT AS revenue_inr
FROM dashboard_view
GROUP BY 1, 2
