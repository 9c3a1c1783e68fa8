-- uses: latest_sales_header silver_store
-- Revenue of the current sales under each store's last name.
SELECT store_id, store_name, sum(total_amount) AS total_sales
FROM latest_sales_header
JOIN (SELECT DISTINCT ON (store_id) * FROM silver_store ORDER BY load_date DESC) USING (store_id)
GROUP BY ALL
