-- One version of each customer, before any city correction.
-- uses: customer_versions
SELECT * FROM customer_versions
QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY city NULLS LAST, shop_name NULLS LAST) = 1
