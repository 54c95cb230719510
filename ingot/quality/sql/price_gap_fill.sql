-- uses: prices_silver
SELECT product_id, first_day::DATE AS month, gross_price, p.month AS priced_on, p.month < first_day AS carried
FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS months(first_day)
JOIN prices_silver p ON p.month < first_day + INTERVAL 1 MONTH AND NOT price_imputed
QUALIFY row_number() OVER (PARTITION BY product_id, first_day ORDER BY p.month DESC, gross_price DESC) = 1
