-- uses: kept_lines, prices_silver, price_closing_list
WITH sold AS (
    SELECT product_id, product_code, year(order_month)::INT AS year, sum(order_qty)::BIGINT AS units
    FROM kept_lines
    WHERE order_month IS NOT NULL
    GROUP BY ALL
), valued AS (
    SELECT product_id, year, if(price_inr IS NULL, 'not_listed', 'zero_price') AS reason, units, (
        SELECT arg_max(p.gross_price, (p.month, p.gross_price))
        FROM prices_silver p
        WHERE p.product_id = sold.product_id AND p.gross_price > 0 AND year(p.month) <= sold.year
    ) AS last_price_inr
    FROM sold LEFT JOIN price_closing_list USING (product_code, year)
    WHERE coalesce(price_inr, 0) = 0
)
SELECT *, units * last_price_inr AS missing_revenue_inr FROM valued
