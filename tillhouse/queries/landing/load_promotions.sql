-- uses: parsed_lines
-- The promotion documents that load.
SELECT line_text AS raw, source_file, load_date
FROM parsed_lines
WHERE entity = 'promotions' AND column_name IS NULL
