SELECT f.product_code,
       coalesce(sum(sold_quantity) FILTER (year(date) = 2024), 0)::BIGINT AS units_2024,
       coalesce(sum(sold_quantity) FILTER (year(date) = 2025), 0)::BIGINT AS units_2025,
       (units_2025 - units_2024) * a.price_inr AS volume_effect_inr,
       (b.price_inr - a.price_inr) * units_2025 AS price_effect_inr,
       units_2025 * b.price_inr - units_2024 * a.price_inr AS revenue_change_inr
FROM fact_orders f
JOIN dim_gross_price a ON a.product_code = f.product_code AND a.year = 2024 AND a.price_inr IS NOT NULL
JOIN dim_gross_price b ON b.product_code = f.product_code AND b.year = 2025 AND b.price_inr IS NOT NULL
WHERE year(date) IN (2024, 2025)
GROUP BY f.product_code, a.price_inr, b.price_inr
