-- Per batch, the greatest row of each line item.
SELECT DISTINCT ON (load_date, line_item_id)
       line_item_id, transaction_id,
       product_id, lpad(regexp_replace(product_id, '[^0-9]', '', 'g'), 6, '0') AS clean_product_id,
       quantity, price, source_file, load_date
FROM bronze_line_items
WHERE line_item_id IS NOT NULL
ORDER BY source_file DESC, transaction_id DESC, product_id DESC, quantity DESC, price DESC
