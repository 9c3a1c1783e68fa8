-- The clean ids with several raw ids.
WITH ids(id_kind, width, raw_id) AS (
    SELECT 'customer', 6, customer_id FROM bronze_customers
    UNION ALL SELECT 'customer', 6, customer_id FROM bronze_sales_header
    UNION ALL SELECT 'product', 6, product_id FROM bronze_products
    UNION ALL SELECT 'product', 6, product_id FROM bronze_line_items
    UNION ALL SELECT 'store', 4, store_id FROM bronze_stores
    UNION ALL SELECT 'store', 4, store_id FROM bronze_sales_header
)
SELECT id_kind, lpad(digits, width, '0') AS clean_id, count(DISTINCT raw_id) AS raw_ids,
       count(*) AS row_count, bool_or(length(digits) > width) AS has_cut,
       bool_or(digits = '') AS has_no_digits
FROM (SELECT *, regexp_replace(raw_id, '[^0-9]', '', 'g') AS digits FROM ids)
GROUP BY ALL
HAVING raw_ids > 1
