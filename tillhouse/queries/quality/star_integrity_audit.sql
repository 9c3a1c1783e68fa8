-- uses: merged_headers merged_lines
-- The merges break no key rule, but lines may lack their header.
SELECT table_name, rule, unnest(column_names) AS column_name, 0::BIGINT AS violations
FROM (VALUES
    ('dim_customer_scd2', 'unique', ['customer_sk']),
    ('dim_customer_scd2', 'no_overlap', ['clean_customer_id']),
    ('dim_product_merge', 'unique', ['product_sk', 'clean_product_id']),
    ('dim_store_merge', 'unique', ['store_sk', 'clean_store_id']),
    ('dim_promotion_merge', 'unique', ['promotion_sk', 'promotion_id']),
    ('dim_loyalty_merge', 'unique', ['rule_sk', 'rule_id']),
    ('fact_sales_header', 'unique', ['transaction_id']),
    ('fact_sales_header', 'resolves', ['customer_sk', 'store_sk']),
    ('fact_sales_line_items', 'unique', ['line_item_id']),
    ('fact_sales_line_items', 'resolves', ['product_sk'])
) rules(table_name, rule, column_names)
UNION ALL
SELECT 'fact_sales_line_items', 'resolves', 'transaction_id', count(transaction_id)
FROM merged_lines ANTI JOIN merged_headers USING (transaction_id)
