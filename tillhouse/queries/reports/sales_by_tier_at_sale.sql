-- uses: latest_sales_header customer_versions
-- Monthly sales by the tier on record on the day of the sale.
SELECT date_trunc('month', transaction_timestamp)::DATE AS sales_month,
       start_date IS NOT NULL AS has_version, loyalty_tier, count(*) AS transactions,
       sum(total_amount) AS revenue
FROM latest_sales_header h
ASOF LEFT JOIN customer_versions v
  ON v.clean_customer_id = h.clean_customer_id AND h.transaction_timestamp::DATE >= v.start_date
WHERE transaction_timestamp IS NOT NULL
GROUP BY ALL
