-- uses: prices_silver
SELECT product_code, max(gross_price) AS price_inr, year(month)::INT AS year
FROM prices_silver
WHERE month IN (SELECT max(month) FROM prices_silver GROUP BY year(month))
GROUP BY ALL
