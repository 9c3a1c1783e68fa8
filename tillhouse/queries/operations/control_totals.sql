-- uses: merged_headers merged_lines merged_promotions merged_loyalty_rules sales_by_store
-- uses: top_products customer_segment daily_sales avg_order_value
-- Rows and money in each gold and summary table that follows from the bronze tables.
SELECT 'fact_sales_header' AS table_name, count(*) AS row_count, sum(total_amount) AS amount
FROM merged_headers
UNION ALL SELECT 'fact_sales_line_items', count(*), sum(quantity * price) FROM merged_lines
UNION ALL SELECT 'dim_customer_scd2', count(*), NULL FROM customer_versions
UNION ALL SELECT 'dim_product_merge', count(*), NULL FROM merged_products
UNION ALL SELECT 'dim_store_merge', count(*), NULL FROM merged_stores
UNION ALL SELECT 'dim_promotion_merge', count(*), NULL FROM merged_promotions
UNION ALL SELECT 'dim_loyalty_merge', count(*), NULL FROM merged_loyalty_rules
UNION ALL SELECT 'total_sales', count(*), sum(total_revenue) FROM total_sales
UNION ALL SELECT 'sales_by_store', count(*), sum(total_sales) FROM sales_by_store
UNION ALL SELECT 'top_products', count(*), sum(revenue) FROM top_products
UNION ALL SELECT 'customer_segment', count(*), NULL FROM customer_segment
UNION ALL SELECT 'daily_sales', count(*), sum(daily_revenue) FROM daily_sales
UNION ALL SELECT 'avg_order_value', count(*), NULL FROM avg_order_value
