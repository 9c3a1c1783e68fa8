-- uses: merged_lines merged_headers merged_products merged_stores customer_versions
-- Each row of the line fact with what its product and its header point to.
SELECT line_item_id, l.transaction_id, transaction_timestamp,
       l.clean_product_id, p.product_name, p.category, p.brand,
       h.clean_store_id, s.store_name, s.region,
       h.clean_customer_id, c.city AS customer_city, c.loyalty_tier,
       quantity, l.price, (quantity * l.price)::DECIMAL(38, 2) AS line_amount,
       date_trunc('month', transaction_timestamp)::DATE AS sales_month
FROM merged_lines l
JOIN merged_products p ON p.clean_product_id = l.clean_product_id
LEFT JOIN merged_headers h ON h.transaction_id = l.transaction_id
LEFT JOIN merged_stores s ON s.clean_store_id = h.clean_store_id
LEFT JOIN customer_versions c
  ON c.clean_customer_id = h.clean_customer_id AND c.start_date = h.customer_start_date
