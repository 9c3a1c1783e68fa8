-- uses: silver_product
-- The product dimension without its surrogate keys.
SELECT DISTINCT ON (clean_product_id)
       first(product_id) OVER from_first AS product_id, clean_product_id,
       product_name, category, brand, price, first(load_date) OVER from_first AS known_from
FROM silver_product s
WINDOW from_first AS (PARTITION BY clean_product_id ORDER BY load_date, s.product_id DESC)
ORDER BY load_date DESC, s.product_id DESC
