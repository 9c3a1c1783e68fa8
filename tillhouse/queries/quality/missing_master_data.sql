-- uses: header_readiness silver_sales_line merged_products
-- The clean ids that sales needed before they were known.
WITH needs(entity, clean_id, load_date, worth, known_from) AS (
    SELECT 'customers', clean_customer_id, load_date, total_amount, customer_from
    FROM header_readiness
    UNION ALL
    SELECT 'stores', clean_store_id, load_date, total_amount, store_from FROM header_readiness
    UNION ALL
    SELECT 'products', clean_product_id, load_date, quantity * l.price, known_from
    FROM silver_sales_line l LEFT JOIN merged_products USING (clean_product_id)
)
SELECT entity, clean_id, count(*) AS orphan_rows, sum(worth) AS amount,
       min(load_date) AS needed_from, known_from
FROM needs
WHERE clean_id IS NOT NULL AND (known_from <= load_date) IS NOT TRUE
GROUP BY ALL
