-- uses: kept_lines, prices_silver, price_latest_per_product
WITH stated AS (
    SELECT product_id, month, max(gross_price) AS gross_price
    FROM prices_silver WHERE NOT price_imputed AND month IS NOT NULL GROUP BY ALL
)
SELECT l.order_month AS month, l.product_id,
       sum(order_qty)::BIGINT AS units,
       coalesce(sum(order_qty) FILTER (gross_price IS NULL), 0)::BIGINT AS unpriced_units,
       coalesce(sum(order_qty * gross_price), 0)::BIGINT AS revenue_inr,
       sum(order_qty * price_inr)::BIGINT AS yearly_price_revenue_inr
FROM kept_lines l
ASOF LEFT JOIN stated s ON s.product_id = l.product_id AND l.order_placement_date >= s.month
LEFT JOIN price_latest_per_product y ON y.product_code = l.product_code AND y.year = year(l.order_month)
WHERE l.order_month IS NOT NULL
GROUP BY 1, 2
