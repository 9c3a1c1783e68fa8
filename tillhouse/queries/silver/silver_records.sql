-- uses: silver_customer silver_product silver_store silver_sales_header silver_sales_line
-- uses: silver_promotion silver_loyalty_rule
-- Every silver row of every entity.
SELECT 'customers' AS entity, source_file, load_date, customer_id AS record_id FROM silver_customer
UNION ALL SELECT 'products', source_file, load_date, product_id FROM silver_product
UNION ALL SELECT 'stores', source_file, load_date, store_id FROM silver_store
UNION ALL SELECT 'sales_header', source_file, load_date, transaction_id FROM silver_sales_header
UNION ALL SELECT 'line_items', source_file, load_date, line_item_id::VARCHAR FROM silver_sales_line
UNION ALL SELECT 'promotions', source_file, load_date, promotion_id FROM silver_promotion
UNION ALL SELECT 'loyalty_rules', source_file, load_date, rule_id FROM silver_loyalty_rule
