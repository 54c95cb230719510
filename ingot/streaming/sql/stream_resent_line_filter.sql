SELECT DISTINCT trim(order_id, ' ') AS order_id, trim(order_placement_date, ' ') AS order_placement_date,
       trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id, trim(order_qty, ' ') AS order_qty
FROM raw_orders
