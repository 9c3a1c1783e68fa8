-- uses: silver_customer silver_product silver_store
-- The batches and clean ids with several silver rows.
WITH ids(entity, load_date, clean_id, raw_id) AS (
    SELECT 'customers', load_date, clean_customer_id, customer_id FROM silver_customer
    UNION ALL SELECT 'products', load_date, clean_product_id, product_id FROM silver_product
    UNION ALL SELECT 'stores', load_date, clean_store_id, store_id FROM silver_store
)
SELECT entity, load_date, clean_id, count(*) AS source_rows, max(raw_id) AS kept_id,
       EXISTS (FROM ids e WHERE e.entity = i.entity AND e.clean_id = i.clean_id
                            AND e.load_date < i.load_date) AS target_exists
FROM ids i
GROUP BY entity, load_date, clean_id
HAVING count(*) > 1
