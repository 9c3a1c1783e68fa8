-- uses: silver_store
-- The store dimension without its surrogate keys.
SELECT DISTINCT ON (clean_store_id)
       first(store_id) OVER from_first AS store_id, clean_store_id,
       store_name, city, state, region, first(load_date) OVER from_first AS known_from
FROM silver_store s
WINDOW from_first AS (PARTITION BY clean_store_id ORDER BY load_date, s.store_id DESC)
ORDER BY load_date DESC, s.store_id DESC
