-- uses: latest_sales_lines
-- The line items that the last batch and the rollbacks insert, update or delete.
WITH earlier AS (
    SELECT DISTINCT ON (line_item_id) *
    FROM silver_sales_line
    WHERE load_date < (SELECT max(load_date) FROM bronze_line_items)
    ORDER BY load_date DESC
), later AS (
    FROM latest_sales_lines ANTI JOIN rollback_requests USING (source_file)
)
SELECT line_item_id,
       CASE WHEN o.load_date IS NULL THEN 'insert'
            WHEN n.load_date IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.transaction_id AS old_transaction_id, n.transaction_id AS new_transaction_id,
       o.clean_product_id AS old_clean_product_id, n.clean_product_id AS new_clean_product_id,
       o.quantity AS old_quantity, n.quantity AS new_quantity,
       o.price AS old_price, n.price AS new_price
FROM earlier o FULL JOIN later n USING (line_item_id)
WHERE change_type <> 'update'
   OR (o.transaction_id, o.clean_product_id, o.quantity, o.price)
      IS DISTINCT FROM (n.transaction_id, n.clean_product_id, n.quantity, n.price)
