-- uses: latest_sales_header latest_sales_lines
-- The transactions whose header and lines do not agree.
SELECT transaction_id,
       CASE WHEN count(h.load_date) = 0 THEN 'no_header'
            WHEN count(line_item_id) = 0 THEN 'no_lines'
            WHEN total_amount IS NULL OR count(quantity * price) < count(*) THEN 'unknown_amount'
            WHEN total_amount <> sum(quantity * price) THEN 'mismatch' END AS status,
       total_amount AS header_amount, sum(quantity * price) AS line_amount,
       count(line_item_id) AS line_count
FROM latest_sales_header h FULL JOIN latest_sales_lines USING (transaction_id)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id, total_amount
HAVING status IS NOT NULL
