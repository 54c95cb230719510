-- uses: prices_silver
SELECT product_code, year(month)::INT AS year, gross_price AS price_inr, month AS priced_on, price_imputed
FROM prices_silver
WHERE month IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_code, year(month) ORDER BY month DESC, gross_price DESC, price_imputed
) = 1
