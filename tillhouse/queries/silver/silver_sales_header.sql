-- Per batch, the newest header of each transaction.
SELECT DISTINCT ON (load_date, transaction_id)
       transaction_id, customer_id,
       lpad(regexp_replace(customer_id, '[^0-9]', '', 'g'), 6, '0') AS clean_customer_id,
       store_id, lpad(regexp_replace(store_id, '[^0-9]', '', 'g'), 4, '0') AS clean_store_id,
       transaction_timestamp, total_amount, source_file, load_date
FROM bronze_sales_header
WHERE transaction_id IS NOT NULL
ORDER BY transaction_timestamp DESC NULLS FIRST, source_file DESC, customer_id DESC,
         store_id DESC, total_amount DESC
