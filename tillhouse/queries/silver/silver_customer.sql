-- Per batch, the newest record of each customer that has an email.
WITH chosen AS (
    SELECT DISTINCT ON (load_date, customer_id) *
    FROM bronze_customers
    WHERE customer_id IS NOT NULL AND email IS NOT NULL
    ORDER BY created_at DESC NULLS FIRST, source_file DESC, first_name DESC, last_name DESC,
             email DESC, phone DESC, city DESC, state DESC, loyalty_tier DESC
), title_cased AS (
    SELECT * EXCLUDE (first_name, last_name, city, state),
           coalesce(array_to_string(
               [upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(
                   trim(COLUMNS('first_name|last_name|city|state'), ' '),
                   '[0-9A-Za-z''=`[:^ascii:]]+|[[:ascii:]]')],
               ''), left(COLUMNS('first_name|last_name|city|state'), 0))
    FROM chosen
)
SELECT customer_id,
       lpad(regexp_replace(customer_id, '[^0-9]', '', 'g'), 6, '0') AS clean_customer_id,
       first_name, last_name, lower(trim(email, ' ')) AS email, trim(phone, ' ') AS phone,
       city, state, upper(trim(loyalty_tier, ' ')) AS loyalty_tier, created_at,
       source_file, load_date
FROM title_cased
