-- uses: header_readiness silver_sales_line merged_products
-- The sales that arrived before a dimension row that they need.
SELECT 'sales_header' AS entity, transaction_id AS record_id, load_date, source_file,
       (customer_from <= load_date) IS NOT TRUE AS missing_customer,
       (store_from <= load_date) IS NOT TRUE AS missing_store,
       false AS missing_product, total_amount::DECIMAL(38, 2) AS amount
FROM header_readiness
WHERE missing_customer OR missing_store
UNION ALL
SELECT 'line_items', line_item_id::VARCHAR, load_date, source_file, false, false, true,
       quantity * l.price
FROM silver_sales_line l LEFT JOIN merged_products USING (clean_product_id)
WHERE (known_from <= load_date) IS NOT TRUE
