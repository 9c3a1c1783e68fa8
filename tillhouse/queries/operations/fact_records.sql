-- uses: merged_headers merged_lines
-- The rows of both facts in one layout.
SELECT 'sales_header' AS entity, transaction_id AS record_id, transaction_id, clean_customer_id,
       customer_start_date, clean_store_id, total_amount::DECIMAL(38, 2) AS amount, source_file
FROM merged_headers
UNION ALL BY NAME
SELECT 'line_items' AS entity, line_item_id::TEXT AS record_id, transaction_id, clean_product_id,
       (quantity * price)::DECIMAL(38, 2) AS amount, source_file
FROM merged_lines
