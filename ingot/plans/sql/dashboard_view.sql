WITH dated AS (
    SELECT *, year(date) AS year,
           CASE WHEN day(date) = 1 AND date BETWEEN DATE '2024-01-01' AND DATE '2025-12-01' THEN date END AS m
    FROM fact_orders
)
SELECT date, product_code, customer_code,
       strftime(m, '%Y%m')::INT AS date_key, year(m)::INT AS year,
       strftime(m, '%B') AS month_name, strftime(m, '%b') AS month_short_name,
       'Q' || quarter(m) AS quarter, strftime(m, '%Y-Q') || quarter(m) AS year_quarter,
       dim_customers.* EXCLUDE (customer_code), dim_products.* EXCLUDE (product_code),
       sold_quantity, price_inr, sold_quantity * price_inr AS total_amount_inr
FROM dated
LEFT JOIN dim_gross_price USING (product_code, year)
LEFT JOIN dim_customers USING (customer_code)
LEFT JOIN dim_products USING (product_code)
