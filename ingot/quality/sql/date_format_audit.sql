-- uses: checked_lines
WITH forms AS (
    SELECT *, CASE
        WHEN order_placement_date IS NULL THEN 'missing'
        WHEN placed_on IS NULL THEN 'unreadable'
        ELSE ['MMMM dd, yyyy', 'yyyy/MM/dd', 'dd-MM-yyyy', 'dd/MM/yyyy', 'yyyy-MM-dd', 'MM/dd/yyyy'][
            list_position(readings, placed_on)
        ]
    END AS date_form
    FROM checked_lines
)
SELECT date_trunc('month', landed_at)::DATE AS landing_month, date_form, sum(copies)::BIGINT AS row_count,
       sum(if(date_form = 'dd/MM/yyyy' AND readings[6] <> placed_on, copies, 0))::BIGINT AS ambiguous_rows,
       sum(if(placed_on > landed_at::DATE, copies, 0))::BIGINT AS future_rows
FROM forms
GROUP BY ALL
