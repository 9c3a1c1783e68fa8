-- uses: parsed_lines
-- The receipt lines that load.
SELECT whole[1] AS line_item_id, text[2] AS transaction_id, text[3] AS product_id,
       whole[4] AS quantity, unit_price[5] AS price, source_file, load_date
FROM parsed_lines
WHERE entity = 'line_items' AND column_name IS NULL
