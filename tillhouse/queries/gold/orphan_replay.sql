-- uses: header_readiness customer_versions
-- The last delivery of each transaction whose customer and store ever arrive.
WITH ready AS (
    SELECT DISTINCT ON (transaction_id)
           *, greatest(load_date, customer_from, store_from) AS merged_on
    FROM header_readiness
    WHERE customer_from IS NOT NULL AND store_from IS NOT NULL
    ORDER BY load_date DESC
)
SELECT transaction_id, r.clean_customer_id, v.start_date AS customer_start_date, clean_store_id,
       transaction_timestamp, total_amount, load_date, merged_on, merged_on > load_date AS replayed
FROM ready r
ASOF JOIN customer_versions v
  ON v.clean_customer_id = r.clean_customer_id AND r.merged_on >= v.start_date
