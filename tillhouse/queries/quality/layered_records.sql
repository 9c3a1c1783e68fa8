-- uses: bronze_records silver_records merged_headers merged_lines
-- The file of every row in bronze, silver and the facts.
SELECT 'bronze' AS layer, entity, source_file FROM bronze_records
UNION ALL SELECT 'silver', entity, source_file FROM silver_records
UNION ALL SELECT 'gold', 'sales_header', source_file FROM merged_headers
UNION ALL SELECT 'gold', 'line_items', source_file FROM merged_lines
