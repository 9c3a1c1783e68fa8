-- uses: parsed_lines
-- The customer lines that load.
SELECT text[1] AS customer_id, text[2] AS first_name, text[3] AS last_name, text[4] AS email,
       text[5] AS phone, text[6] AS city, text[7] AS state, text[8] AS loyalty_tier,
       moment[9] AS created_at, source_file, load_date
FROM parsed_lines
WHERE entity = 'customers' AND column_name IS NULL
