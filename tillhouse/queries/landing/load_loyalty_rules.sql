-- uses: parsed_lines
-- The loyalty rule documents that load.
SELECT line_text AS raw, source_file, load_date
FROM parsed_lines
WHERE entity = 'loyalty_rules' AND column_name IS NULL
