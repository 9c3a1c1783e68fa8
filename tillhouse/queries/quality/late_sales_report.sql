-- uses: silver_sales_header
-- Late, future, undated, re-sent and stale sales per batch.
SELECT h.load_date, count(*) AS total_rows,
       count(*) FILTER (h.transaction_timestamp::DATE < batch_before.load_date) AS late_rows,
       count(*) FILTER (h.transaction_timestamp::DATE > h.load_date) AS future_rows,
       count(*) FILTER (h.transaction_timestamp IS NULL) AS undated_rows,
       count(sent_before.load_date) AS resent_rows,
       count(*) FILTER (h.transaction_timestamp < sent_before.transaction_timestamp) AS stale_rows
FROM silver_sales_header h
ASOF LEFT JOIN (SELECT DISTINCT load_date FROM silver_sales_header) batch_before
  ON h.load_date > batch_before.load_date
ASOF LEFT JOIN silver_sales_header sent_before
  ON h.transaction_id = sent_before.transaction_id AND h.load_date > sent_before.load_date
GROUP BY ALL
