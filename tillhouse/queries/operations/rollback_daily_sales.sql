-- uses: silver_sales_header
-- Daily revenue with and without the requested files.
WITH restated AS (
    SELECT DISTINCT ON (load_date, transaction_id) transaction_timestamp, total_amount AS after
    FROM bronze_sales_header ANTI JOIN rollback_requests USING (source_file)
    WHERE transaction_id IS NOT NULL
    ORDER BY transaction_timestamp DESC NULLS FIRST, source_file DESC, customer_id DESC,
             store_id DESC, total_amount DESC
)
SELECT transaction_timestamp::DATE AS sales_date,
       coalesce(sum(total_amount), 0) AS revenue_before, coalesce(sum(after), 0) AS revenue_after,
       revenue_after - revenue_before AS revenue_change
FROM (FROM silver_sales_header UNION ALL BY NAME FROM restated)
GROUP BY sales_date
