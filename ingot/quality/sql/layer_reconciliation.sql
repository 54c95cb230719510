-- uses: typed_lines
SELECT file_name, bronze_rows, bronze_rows - count(*) AS duplicate_rows,
       count(*) FILTER (len(reasons) > 0 AND reasons <> ['unknown_product']) AS invalid_rows,
       count(*) FILTER (reasons = ['unknown_product']) AS unknown_product_rows,
       count(*) FILTER (len(reasons) = 0) AS silver_rows,
       count(*) FILTER (len(reasons) = 0 AND order_placement_date IS NULL) AS undated_rows,
       sum(if(len(reasons) = 0, order_qty, 0))::BIGINT AS silver_units
FROM typed_lines
JOIN (SELECT file_name, count(*) AS bronze_rows FROM raw_orders GROUP BY ALL) USING (file_name)
GROUP BY file_name, bronze_rows
