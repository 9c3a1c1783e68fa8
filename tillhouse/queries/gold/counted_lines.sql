-- uses: silver_sales_line merged_products
-- The silver lines whose product was known in their batch.
SELECT l.*
FROM silver_sales_line l
JOIN merged_products p ON p.clean_product_id = l.clean_product_id AND p.known_from <= l.load_date
