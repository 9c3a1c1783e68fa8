-- uses: aged_sales latest_sales_lines
-- Who bought what, before the cutoff and from it on.
SELECT DISTINCT clean_customer_id, clean_product_id, age <= 0 AS is_held_out
FROM latest_sales_lines JOIN aged_sales USING (transaction_id)
WHERE quantity > 0 AND clean_product_id IS NOT NULL AND clean_customer_id IS NOT NULL
