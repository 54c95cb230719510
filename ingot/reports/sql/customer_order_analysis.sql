-- uses: dashboard_view
SELECT customer_code, customer, market, platform, channel,
       count(DISTINCT date_trunc('month', date)) AS active_months, count(DISTINCT product_code) AS products,
       min(date) AS first_date, max(date) AS last_date,
       coalesce(sum(sold_quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount_inr), 0)::BIGINT AS revenue_inr
FROM dashboard_view
WHERE customer_code IS NOT NULL
GROUP BY ALL
