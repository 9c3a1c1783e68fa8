-- uses: parsed_lines
-- Loaded and refused lines per file.
SELECT source_file, entity, count(*) AS rows_parsed,
       count(*) - count(column_name) AS rows_loaded, count(column_name) AS rows_rejected
FROM parsed_lines
GROUP BY ALL
