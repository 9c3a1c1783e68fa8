-- uses: parsed_lines
-- The product lines that load.
SELECT text[1] AS product_id, text[2] AS product_name, text[3] AS category,
       unit_price[4] AS price, text[5] AS brand, source_file, load_date
FROM parsed_lines
WHERE entity = 'products' AND column_name IS NULL
