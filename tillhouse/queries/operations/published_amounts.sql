-- uses: latest_sales_header latest_sales_lines stream_daily_sales stream_total_sales
-- uses: stream_top_products stream_header_line_match
-- Rows and money per date in the latest and live tables.
SELECT table_name, row_date, count(*) AS row_count, sum(amount)::DECIMAL(38, 2) AS amount
FROM (
    SELECT 'latest_sales_header', load_date, total_amount FROM latest_sales_header
    UNION ALL SELECT 'latest_sales_lines', load_date, quantity * price FROM latest_sales_lines
    UNION ALL SELECT 'stream_daily_sales', sales_date, daily_revenue FROM stream_daily_sales
    UNION ALL SELECT 'stream_total_sales', load_date, total_revenue FROM stream_total_sales
    UNION ALL SELECT 'stream_top_products', load_date, revenue FROM stream_top_products
    UNION ALL
    SELECT 'stream_header_line_match', line_load_date, line_amount FROM stream_header_line_match
) published(table_name, row_date, amount)
GROUP BY table_name, row_date
