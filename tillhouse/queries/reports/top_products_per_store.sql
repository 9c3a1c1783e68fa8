-- uses: merged_headers merged_lines
-- The ten products with the highest revenue in each store.
WITH sold AS (
    SELECT clean_store_id, clean_product_id, sum(quantity)::BIGINT AS units,
           sum(quantity * price) AS revenue
    FROM merged_lines JOIN merged_headers USING (transaction_id)
    GROUP BY ALL
)
SELECT clean_store_id, row_number() OVER best_first::INT AS sales_rank, clean_product_id,
       product_name, units, revenue
FROM sold JOIN merged_products USING (clean_product_id)
WHERE revenue IS NOT NULL
WINDOW best_first AS (PARTITION BY clean_store_id ORDER BY revenue DESC, clean_product_id)
QUALIFY sales_rank <= 10
