-- uses: merged_headers merged_lines
-- Monthly sales per region and category.
SELECT date_trunc('month', transaction_timestamp)::DATE AS sales_month, region, category,
       sum(quantity)::BIGINT AS units, sum(quantity * l.price) AS revenue,
       count(DISTINCT transaction_id) AS transactions
FROM merged_lines l
JOIN merged_headers USING (transaction_id)
JOIN merged_products USING (clean_product_id)
JOIN merged_stores USING (clean_store_id)
GROUP BY ALL
