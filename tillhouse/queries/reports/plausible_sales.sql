-- uses: latest_sales_header
-- The current sales that are dated within the year before they were loaded.
SELECT *, transaction_timestamp::DATE AS sales_date
FROM latest_sales_header
WHERE load_date - sales_date BETWEEN 0 AND 365
