-- uses: total_sales
-- Revenue per transaction.
SELECT total_revenue::DOUBLE / total_transactions AS avg_order_value FROM total_sales
