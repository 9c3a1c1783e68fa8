-- Per batch, the greatest record of each store.
WITH chosen AS (
    SELECT DISTINCT ON (load_date, store_id) *
    FROM bronze_stores
    WHERE store_id IS NOT NULL
    ORDER BY source_file DESC, store_name DESC, city DESC, state DESC, region DESC
), title_cased AS (
    SELECT * EXCLUDE (city, state),
           coalesce(array_to_string(
               [upper(word[1]) || lower(word[2:]) FOR word IN regexp_extract_all(
                   trim(COLUMNS('city|state'), ' '),
                   '[0-9A-Za-z''=`[:^ascii:]]+|[[:ascii:]]')],
               ''), left(COLUMNS('city|state'), 0))
    FROM chosen
)
SELECT store_id, lpad(regexp_replace(store_id, '[^0-9]', '', 'g'), 4, '0') AS clean_store_id,
       trim(store_name, ' ') AS store_name, city, state, trim(region, ' ') AS region,
       source_file, load_date
FROM title_cased
