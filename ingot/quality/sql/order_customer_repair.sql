-- uses: checked_lines, typed_lines
WITH named AS (
    SELECT order_id, list(DISTINCT customer_id) AS customers
    FROM typed_lines WHERE NOT list_contains(reasons, 'customer_id') GROUP BY order_id
)
SELECT trim(l.order_id, ' ') AS order_id, l.customer_id AS raw_customer_id, product_id, file_name,
       coalesce(len(customers), 0) AS candidates,
       CASE WHEN len(customers) = 1 THEN customers[1] END AS recommended_customer_id
FROM checked_lines l LEFT JOIN named n ON n.order_id = trim(l.order_id, ' ')
WHERE list_contains(reasons, 'customer_id') AND NOT list_contains(reasons, 'order_id')
