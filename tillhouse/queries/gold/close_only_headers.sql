-- uses: silver_sales_header close_only_versions merged_stores
-- The header fact over the close-only customer dimension, without its surrogate keys.
WITH counted AS (
    SELECT h.*, v.start_date AS customer_start_date
    FROM silver_sales_header h
    JOIN close_only_versions v
      ON v.clean_customer_id = h.clean_customer_id
     AND h.load_date >= v.start_date AND h.load_date < coalesce(v.end_date, 'infinity')
    JOIN merged_stores s ON s.clean_store_id = h.clean_store_id AND s.known_from <= h.load_date
)
SELECT DISTINCT ON (transaction_id)
       * REPLACE (arg_min(source_file, load_date) OVER (PARTITION BY transaction_id) AS source_file)
FROM counted
ORDER BY load_date DESC
