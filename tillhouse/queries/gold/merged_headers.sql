-- uses: counted_headers
-- The header fact without its surrogate keys.
SELECT DISTINCT ON (transaction_id)
       * REPLACE (arg_min(source_file, load_date) OVER (PARTITION BY transaction_id) AS source_file)
FROM counted_headers
ORDER BY load_date DESC
