-- uses: promotion_documents loyalty_documents
-- Every bronze row of every entity, with the required field that it lacks, if any.
SELECT 'customers' AS entity, source_file, load_date, customer_id AS record_id,
       CASE WHEN customer_id IS NULL THEN 'missing_id'
            WHEN email IS NULL THEN 'missing_email' END AS fault
FROM bronze_customers
UNION ALL
SELECT 'products', source_file, load_date, product_id,
       CASE WHEN product_id IS NULL THEN 'missing_id' WHEN price IS NULL THEN 'missing_price' END
FROM bronze_products
UNION ALL
SELECT 'stores', source_file, load_date, store_id, if(store_id IS NULL, 'missing_id', NULL)
FROM bronze_stores
UNION ALL
SELECT 'sales_header', source_file, load_date, transaction_id,
       if(transaction_id IS NULL, 'missing_id', NULL)
FROM bronze_sales_header
UNION ALL
SELECT 'line_items', source_file, load_date, line_item_id::VARCHAR,
       if(line_item_id IS NULL, 'missing_id', NULL)
FROM bronze_line_items
UNION ALL
SELECT 'promotions', source_file, load_date, given_id, if(has_id, NULL, 'missing_id')
FROM promotion_documents
UNION ALL
SELECT 'loyalty_rules', source_file, load_date, given_id, if(has_id, NULL, 'missing_id')
FROM loyalty_documents
