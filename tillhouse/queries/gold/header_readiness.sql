-- uses: silver_sales_header silver_customer merged_stores
-- Every silver header with the days from which its customer and its store are known.
SELECT h.*, c.known_from AS customer_from, s.known_from AS store_from
FROM silver_sales_header h
LEFT JOIN (SELECT clean_customer_id, min(load_date) AS known_from
           FROM silver_customer GROUP BY ALL) c USING (clean_customer_id)
LEFT JOIN merged_stores s USING (clean_store_id)
