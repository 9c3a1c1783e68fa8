-- The exact counts that approx_distinct_sales estimates.
SELECT if(grouping(clean_store_id) = 0, 'store', 'chain') AS level, sales_month, clean_store_id,
       count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT clean_customer_id) AS customers
FROM (SELECT transaction_id, date_trunc('month', transaction_timestamp)::DATE AS sales_month,
             lpad(regexp_replace(store_id, '\D', '', 'g'), 4, '0') AS clean_store_id,
             lpad(regexp_replace(customer_id, '\D', '', 'g'), 6, '0') AS clean_customer_id
      FROM bronze_sales_header
      WHERE transaction_id IS NOT NULL)
GROUP BY GROUPING SETS ((sales_month, clean_store_id), (sales_month))
