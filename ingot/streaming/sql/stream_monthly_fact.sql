-- uses: orders_monthly_gold
SELECT * FROM orders_monthly_gold
