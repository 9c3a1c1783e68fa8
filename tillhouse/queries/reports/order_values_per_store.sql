-- uses: latest_sales_header
-- The sorted amounts that approx_order_value_quantiles picks from.
SELECT clean_store_id, list(total_amount ORDER BY total_amount) AS amounts
FROM latest_sales_header
WHERE total_amount IS NOT NULL
GROUP BY clean_store_id
