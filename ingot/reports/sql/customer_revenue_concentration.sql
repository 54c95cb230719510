-- uses: dashboard_view
WITH ranked AS (
    SELECT customer_code, sum(total_amount_inr)::BIGINT AS revenue_inr,
           row_number() OVER largest_first AS position,
           sum(revenue_inr) OVER largest_first AS covered,
           sum(revenue_inr) OVER () AS overall
    FROM dashboard_view
    WHERE customer_code IS NOT NULL
    GROUP BY customer_code
    HAVING revenue_inr > 0
    WINDOW largest_first AS (ORDER BY revenue_inr DESC, customer_code)
)
SELECT customer_code, revenue_inr, position, covered / overall AS cumulative_share,
       CASE WHEN (covered - revenue_inr) * 100 < overall * 80 THEN 'A'
            WHEN (covered - revenue_inr) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
