-- uses: counted_lines
-- The line fact without its surrogate keys.
SELECT DISTINCT ON (line_item_id)
       * REPLACE (arg_min(source_file, load_date) OVER (PARTITION BY line_item_id) AS source_file)
FROM counted_lines
ORDER BY load_date DESC
