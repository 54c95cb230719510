SELECT m::DATE AS month_start_date, strftime(m, '%Y%m')::INT AS date_key, year(m)::INT AS year,
       strftime(m, '%B') AS month_name, strftime(m, '%b') AS month_short_name,
       'Q' || quarter(m) AS quarter, strftime(m, '%Y-Q') || quarter(m) AS year_quarter
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)) AS m
    FROM fact_orders
)
