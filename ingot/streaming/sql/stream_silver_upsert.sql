-- uses: orders_key_dedup
SELECT * EXCLUDE (versions) FROM orders_key_dedup
