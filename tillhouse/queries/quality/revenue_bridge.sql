-- uses: counted_headers
-- Monthly revenue of all silver headers, split by what the fact merge made of each.
WITH fates AS (
    SELECT transaction_id, load_date,
           load_date = max(load_date) OVER (PARTITION BY transaction_id) AS stands
    FROM counted_headers
)
SELECT date_trunc('month', transaction_timestamp)::DATE AS sales_month,
       coalesce(sum(total_amount), 0) AS published_revenue,
       coalesce(sum(total_amount) FILTER (stands IS NULL), 0) AS orphaned_revenue,
       coalesce(sum(total_amount) FILTER (NOT stands), 0) AS overwritten_revenue,
       coalesce(sum(total_amount) FILTER (stands), 0) AS fact_revenue,
       0 AS unexplained_revenue
FROM silver_sales_header LEFT JOIN fates USING (transaction_id, load_date)
GROUP BY ALL
