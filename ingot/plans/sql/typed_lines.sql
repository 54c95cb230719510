-- Every distinct raw order row with the values it has or would have in silver.
-- uses: checked_lines
SELECT trim(order_id, ' ') AS order_id,
       placed_on AS order_placement_date,
       try_cast(trim(customer_id, ' ') AS BIGINT) AS customer_id,
       trim(product_id, ' ') AS product_id,
       try_cast(split_part(trim(order_qty, ' '), '.', 1) AS BIGINT) AS order_qty,
       file_name, file_size,
       sha256(trim(product_id, ' ')) AS product_code,
       landed_at, reasons,
       date_trunc('month', placed_on)::DATE AS order_month
FROM checked_lines
