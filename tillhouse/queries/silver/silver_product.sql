-- Per batch, the greatest priced record of each product.
SELECT DISTINCT ON (load_date, product_id)
       product_id, lpad(regexp_replace(product_id, '[^0-9]', '', 'g'), 6, '0') AS clean_product_id,
       trim(COLUMNS(['product_name', 'category', 'brand']), ' '),
       try_cast(round(price::DECIMAL(18, 2)) AS DECIMAL(10, 2)) AS price, source_file, load_date
FROM bronze_products b
WHERE product_id IS NOT NULL AND b.price IS NOT NULL
ORDER BY source_file DESC, b.product_name DESC, b.category DESC, b.price DESC, b.brand DESC
