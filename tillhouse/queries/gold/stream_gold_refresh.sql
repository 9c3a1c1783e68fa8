-- uses: counted_headers counted_lines silver_promotion silver_loyalty_rule silver_records
-- What each batch did to each gold table.
WITH writes AS (
    SELECT 'products' AS entity, load_date, clean_product_id AS id FROM silver_product
    UNION SELECT 'stores', load_date, clean_store_id FROM silver_store
    UNION SELECT 'promotions', load_date, promotion_id FROM silver_promotion
    UNION SELECT 'loyalty_rules', load_date, rule_id FROM silver_loyalty_rule
    UNION SELECT 'sales_header', load_date, transaction_id FROM counted_headers
    UNION SELECT 'line_items', load_date, line_item_id::VARCHAR FROM counted_lines
), happenings AS (
    SELECT entity, load_date, 'source' AS kind FROM silver_records
    UNION ALL SELECT 'customers', start_date, 'insert' FROM customer_versions
    UNION ALL SELECT 'customers', end_date, 'update' FROM customer_versions WHERE end_date NOTNULL
    UNION ALL
    SELECT entity, load_date,
           if(id IS NULL OR load_date = min(load_date) OVER (PARTITION BY entity, id),
              'insert', 'update')
    FROM writes
), counts AS (
    SELECT table_name, load_date, count(*) FILTER (kind = 'source') AS source_rows,
           count(*) FILTER (kind = 'insert') AS rows_inserted,
           count(*) FILTER (kind = 'update') AS rows_updated
    FROM happenings
    NATURAL JOIN (VALUES
        ('customers', 'dim_customer_scd2'), ('products', 'dim_product_merge'),
        ('stores', 'dim_store_merge'), ('promotions', 'dim_promotion_merge'),
        ('loyalty_rules', 'dim_loyalty_merge'), ('sales_header', 'fact_sales_header'),
        ('line_items', 'fact_sales_line_items')
    ) targets(entity, table_name)
    GROUP BY ALL
)
SELECT *, sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY load_date)::BIGINT AS rows_after
FROM counts
