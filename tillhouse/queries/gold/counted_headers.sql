-- uses: silver_sales_header customer_versions merged_stores
-- The silver headers whose customer and store were known in their batch.
SELECT h.*, v.start_date AS customer_start_date
FROM silver_sales_header h
JOIN customer_versions v
  ON v.clean_customer_id = h.clean_customer_id
 AND h.load_date >= v.start_date AND h.load_date < coalesce(v.end_date, 'infinity')
JOIN merged_stores s ON s.clean_store_id = h.clean_store_id AND s.known_from <= h.load_date
