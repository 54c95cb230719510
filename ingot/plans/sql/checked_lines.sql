-- Every distinct raw order row with its number of copies, its date as read and the rules it breaks.
-- uses: known_products
WITH counted AS (
    SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL
), stripped AS (
    SELECT *, regexp_replace(trim(order_placement_date, ' '), '^[A-Za-z]+,[ \t\n\v\f\r]*', '') AS written
    FROM counted
), read AS (
    SELECT *, CASE WHEN NOT contains(written, '0000') THEN [
        CASE WHEN lower(written) = lower(strftime(try_strptime(written, '%B %d, %Y'), '%B %d, %Y'))
             THEN try_strptime(written, '%B %d, %Y') END,
        CASE WHEN regexp_full_match(written, '\d{4}/\d\d/\d\d') THEN try_strptime(written, '%Y/%m/%d') END,
        CASE WHEN regexp_full_match(written, '\d\d-\d\d-\d{4}') THEN try_strptime(written, '%d-%m-%Y') END,
        CASE WHEN regexp_full_match(written, '\d\d/\d\d/\d{4}') THEN try_strptime(written, '%d/%m/%Y') END,
        CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_strptime(written, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(written, '\d\d/\d\d/\d{4}') THEN try_strptime(written, '%m/%d/%Y') END
    ]::DATE[] END AS readings
    FROM stripped
)
SELECT * EXCLUDE (written),
       [d FOR d IN readings IF d IS NOT NULL][1] AS placed_on,
       [r FOR r IN [
           CASE WHEN regexp_full_match(trim(order_id, ' '), '[^ \t\n\v\f\r]{12}') THEN NULL ELSE 'order_id' END,
           CASE WHEN regexp_full_match(trim(product_id, ' '), '\d{8}') THEN NULL ELSE 'product_id' END,
           CASE WHEN regexp_full_match(trim(customer_id, ' '), '\d{1,18}') THEN NULL ELSE 'customer_id' END,
           CASE WHEN regexp_full_match(trim(order_qty, ' '), '-?\d{1,9}(\.\d+)?') THEN NULL ELSE 'order_qty' END,
           CASE WHEN regexp_full_match(trim(product_id, ' '), '\d{8}')
                 AND trim(product_id, ' ') NOT IN (SELECT * FROM known_products) THEN 'unknown_product' END
       ] IF r IS NOT NULL] AS reasons
FROM read
