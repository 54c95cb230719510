-- uses: customers_silver
WITH held AS (
    SELECT * FROM dim_customers WHERE channel = 'Acquisition'
), fresh AS (
    SELECT customer_code, customer_name AS customer, market, platform, channel FROM customers_silver
)
SELECT if(customer_code IN (SELECT customer_code FROM held), 'update_postimage', 'insert') AS change_type, *
FROM (SELECT * FROM fresh EXCEPT SELECT * FROM held)
UNION ALL
SELECT if(customer_code IN (SELECT customer_code FROM fresh), 'update_preimage', 'delete'), *
FROM (SELECT * FROM held EXCEPT SELECT * FROM fresh)
