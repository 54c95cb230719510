SELECT date_trunc('month', date)::DATE AS date, product_code, customer_code,
       sum(sold_quantity)::BIGINT AS sold_quantity, count(*) AS source_rows
FROM fact_orders
GROUP BY 1, 2, 3
