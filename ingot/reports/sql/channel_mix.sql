-- uses: dashboard_view
SELECT year_quarter, market, platform, channel,
       count(DISTINCT customer_code) AS customers,
       coalesce(sum(total_amount_inr), 0)::BIGINT AS revenue_inr,
       revenue_inr / nullif(sum(revenue_inr) OVER (PARTITION BY year_quarter, market), 0) AS market_share
FROM dashboard_view
WHERE year_quarter IS NOT NULL
GROUP BY year_quarter, market, platform, channel
