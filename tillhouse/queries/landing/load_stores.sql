-- uses: parsed_lines
-- The store lines that load.
SELECT text[1] AS store_id, text[2] AS store_name, text[3] AS city, text[4] AS state,
       text[5] AS region, source_file, load_date
FROM parsed_lines
WHERE entity = 'stores' AND column_name IS NULL
