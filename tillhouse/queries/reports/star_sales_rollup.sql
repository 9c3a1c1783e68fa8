-- uses: merged_headers
-- Monthly sales per store, state, region and chain.
SELECT date_trunc('month', transaction_timestamp)::DATE AS sales_month,
       CASE grouping(region, state, clean_store_id)
            WHEN 0 THEN 'store' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'chain' END AS level,
       region, state, clean_store_id, count(*) AS transactions,
       count(DISTINCT clean_customer_id) AS customers, sum(total_amount) AS revenue
FROM merged_headers JOIN merged_stores USING (clean_store_id)
GROUP BY sales_month, ROLLUP (region, state, clean_store_id)
