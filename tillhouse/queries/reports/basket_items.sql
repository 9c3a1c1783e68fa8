-- uses: latest_sales_lines
-- Each bought product once per transaction.
SELECT DISTINCT transaction_id, clean_product_id AS product
FROM latest_sales_lines
WHERE quantity > 0 AND transaction_id IS NOT NULL AND clean_product_id IS NOT NULL
