-- uses: silver_sales_header silver_store
-- Revenue over all pairs of a sale and a record of its store.
SELECT store_id, store_name, sum(total_amount) AS total_sales
FROM silver_store JOIN silver_sales_header USING (store_id)
GROUP BY ALL
