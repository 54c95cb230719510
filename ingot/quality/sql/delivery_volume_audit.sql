WITH calendar AS (
    SELECT unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY))::DATE AS landed_on
    FROM raw_orders
), days AS (
    SELECT landed_on, count(DISTINCT file_name) AS files, count(file_name) AS row_count
    FROM calendar LEFT JOIN raw_orders ON landed_at::DATE = landed_on
    GROUP BY landed_on
), compared AS (
    SELECT *, avg(row_count) OVER (ORDER BY landed_on ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM days
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
               WHEN row_count < usual_rows / 2 THEN 'low'
               WHEN row_count > usual_rows * 2 THEN 'high'
               ELSE 'usual' END AS status
FROM compared
