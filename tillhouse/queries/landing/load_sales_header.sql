-- uses: parsed_lines
-- The receipts that load.
SELECT text[1] AS transaction_id, text[2] AS customer_id, text[3] AS store_id,
       moment[4] AS transaction_timestamp, amount[5] AS total_amount, source_file, load_date
FROM parsed_lines
WHERE entity = 'sales_header' AND column_name IS NULL
