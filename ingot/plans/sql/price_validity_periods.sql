-- Within a stretch of one price, a day's number among all days and among that price's days rise together.
-- uses: prices_silver
WITH days AS (
    SELECT product_id, month, max(gross_price) AS price
    FROM prices_silver
    WHERE month IS NOT NULL AND NOT price_imputed
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY month)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY month) AS stretch
    FROM days
), stretches AS (
    SELECT product_id, price, min(month) AS valid_from FROM numbered GROUP BY product_id, price, stretch
)
SELECT product_id, valid_from, lead(valid_from) OVER history AS valid_to,
       price AS gross_price, lag(price) OVER history AS previous_price
FROM stretches
WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
