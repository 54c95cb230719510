WITH purchases AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY customer_code))::DATE AS cohort_month
    FROM fact_orders
    WHERE date IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity > 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_code) AS cohort_customers FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since,
       count(DISTINCT customer_code) AS active_customers, sum(sold_quantity)::BIGINT AS units,
       cohort_customers, active_customers / cohort_customers AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 5
