-- The whole table is rebuilt for every version and compared with the version before.
-- uses: ranked_lines
WITH loads AS (
    SELECT version, lag(version) OVER (ORDER BY version) AS previous
    FROM (SELECT DISTINCT date_trunc('month', landed_at)::DATE AS version FROM ranked_lines)
), snapshots AS (
    SELECT version, previous, order_id, product_id,
           arg_max(struct_pack(order_placement_date, customer_id, order_qty), precedence) AS image
    FROM loads JOIN ranked_lines ON landed_at < version + INTERVAL 1 MONTH
    GROUP BY ALL
), differences AS (
    SELECT n.version, n.order_id, n.product_id, o.image AS old_image, n.image AS new_image
    FROM snapshots n
    LEFT JOIN snapshots o ON o.version = n.previous AND o.order_id = n.order_id AND o.product_id = n.product_id
    WHERE o.image IS DISTINCT FROM n.image
)
SELECT version, if(old_image IS NULL, 'insert', 'update_postimage') AS change_type, order_id, product_id, new_image.*
FROM differences
UNION ALL
SELECT version, 'update_preimage', order_id, product_id, old_image.* FROM differences WHERE old_image IS NOT NULL
