-- uses: exported_customers
SELECT *, concat_ws('-', shop_name, city) AS customer_name,
       'India' AS market, 'NuvrekFuel' AS platform, 'Acquisition' AS channel
FROM (
    SELECT customer_code, shop_name,
           coalesce(e.city, (SELECT min(c.city) FROM city_corrections c WHERE c.customer_id = customer_code)) AS city
    FROM exported_customers e
)
