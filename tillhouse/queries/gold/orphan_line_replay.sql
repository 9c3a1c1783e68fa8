-- uses: silver_sales_line merged_products
-- The last delivery of each line item whose product ever arrives.
SELECT DISTINCT ON (line_item_id)
       line_item_id, transaction_id, clean_product_id, quantity, l.price, load_date,
       greatest(load_date, known_from) AS merged_on, known_from > load_date AS replayed
FROM silver_sales_line l JOIN merged_products USING (clean_product_id)
ORDER BY load_date DESC
