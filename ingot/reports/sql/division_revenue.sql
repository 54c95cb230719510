-- uses: dashboard_view
SELECT division,
       coalesce(sum(sold_quantity), 0)::BIGINT AS units,
       coalesce(sum(sold_quantity) FILTER (total_amount_inr IS NULL), 0)::BIGINT AS unpriced_units,
       coalesce(sum(total_amount_inr), 0)::BIGINT AS revenue_inr,
       revenue_inr / nullif(sum(revenue_inr) OVER (), 0) AS revenue_share
FROM dashboard_view
GROUP BY division
