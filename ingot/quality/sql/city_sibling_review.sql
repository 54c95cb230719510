-- uses: exported_customers
WITH chains AS (
    SELECT shop_name, list_sort(list_distinct(list(city))) AS cities, count(*) AS chain_customers
    FROM exported_customers GROUP BY shop_name
)
SELECT customer_code, shop_name, cities[1] AS first_city, cities[2] AS second_city, chain_customers
FROM exported_customers JOIN chains USING (shop_name)
WHERE city IS NULL AND len(cities) = 2
