-- The exact counts, of all products, that approx_best_sellers estimates.
SELECT lpad(regexp_replace(product_id, '\D', '', 'g'), 6, '0') AS clean_product_id,
       count(*) AS line_count
FROM bronze_line_items
WHERE product_id IS NOT NULL
GROUP BY clean_product_id
