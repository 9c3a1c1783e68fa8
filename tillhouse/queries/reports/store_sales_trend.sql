-- uses: latest_sales_header
-- Daily revenue per store against its earlier days.
WITH daily AS (
    SELECT clean_store_id, transaction_timestamp::DATE AS sales_date, sum(total_amount) AS revenue
    FROM latest_sales_header
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, sum(e.revenue) FILTER (d.sales_date - e.sales_date < 7) AS revenue_7_days,
       sum(e.revenue) FILTER (d.sales_date - e.sales_date = 7) AS revenue_week_before,
       sum(e.revenue) FILTER (e.sales_date >= date_trunc('month', d.sales_date)) AS month_to_date
FROM daily d JOIN daily e ON e.clean_store_id = d.clean_store_id AND e.sales_date <= d.sales_date
GROUP BY ALL
