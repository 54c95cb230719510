-- uses: dashboard_view
SELECT grouping(year_quarter) = 0 AS by_quarter, grouping(division) = 0 AS by_division,
       grouping(channel) = 0 AS by_channel, year_quarter, division, channel,
       coalesce(sum(sold_quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount_inr), 0)::BIGINT AS revenue_inr,
       count(DISTINCT customer_code) AS customers
FROM dashboard_view
GROUP BY CUBE (year_quarter, division, channel)
