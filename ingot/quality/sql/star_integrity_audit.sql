-- uses: dashboard_view
WITH outcomes AS (
    SELECT sold_quantity, [
        date_key IS NULL,
        NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_code = v.customer_code),
        NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_code = v.product_code),
        price_inr IS NULL,
        price_inr = 0,
        sold_quantity IS NULL
    ] AS fails
    FROM dashboard_view v
), checks AS (
    SELECT unnest(['no_month', 'no_customer', 'no_product', 'no_price', 'zero_price', 'no_quantity']) AS check_name,
           unnest(range(1, 7)) AS place
)
SELECT check_name, count(*) FILTER (fails[place]) AS failed_rows,
       coalesce(sum(sold_quantity) FILTER (fails[place]), 0)::BIGINT AS failed_units,
       failed_rows / nullif(count(fails), 0) AS failed_share
FROM checks LEFT JOIN outcomes ON true
GROUP BY check_name
