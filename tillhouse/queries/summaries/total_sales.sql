-- uses: silver_sales_header
-- Revenue of all deliveries, and the number of transactions.
SELECT sum(delivered) AS total_revenue, count(*) AS total_transactions
FROM (SELECT sum(total_amount) AS delivered FROM silver_sales_header GROUP BY transaction_id)
