-- uses: parsed_lines
-- The refused lines.
SELECT entity, source_file, line_text, column_name,
       CASE WHEN column_name = 'raw' THEN 'bad_json'
            WHEN column_name IN ('created_at', 'transaction_timestamp') THEN 'bad_timestamp'
            ELSE 'bad_number' END AS reason
FROM parsed_lines
WHERE column_name IS NOT NULL
