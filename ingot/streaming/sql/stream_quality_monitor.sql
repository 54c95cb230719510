-- uses: checked_lines
SELECT landed_at::DATE AS landed_on, sum(copies)::BIGINT AS row_count,
       sum(if(list_contains(reasons, 'order_id'), copies, 0))::BIGINT AS bad_order_id,
       sum(if(list_contains(reasons, 'product_id'), copies, 0))::BIGINT AS bad_product_id,
       sum(if(list_contains(reasons, 'customer_id'), copies, 0))::BIGINT AS bad_customer_id,
       sum(if(list_contains(reasons, 'order_qty'), copies, 0))::BIGINT AS bad_order_qty,
       sum(if(len(reasons) > 0 AND reasons <> ['unknown_product'], copies, 0))::BIGINT AS rejected_rows,
       rejected_rows * 4 > row_count AS alert
FROM checked_lines
GROUP BY 1
