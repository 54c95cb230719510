-- uses: kept_lines
SELECT * EXCLUDE (landed_at, order_month) FROM kept_lines
