-- uses: checked_lines
SELECT order_id, order_placement_date, customer_id, product_id, order_qty, file_name, reasons AS reject_reasons
FROM checked_lines
WHERE len(reasons) > 0
