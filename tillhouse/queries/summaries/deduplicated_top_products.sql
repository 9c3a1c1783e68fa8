-- uses: latest_sales_lines silver_product
-- Units and revenue of the current lines under each product's last name.
SELECT product_name, sum(quantity)::BIGINT AS total_quantity_sold,
       sum(quantity * line.price) AS revenue
FROM latest_sales_lines line
JOIN (SELECT DISTINCT ON (product_id) * FROM silver_product ORDER BY load_date DESC)
     USING (product_id)
GROUP BY ALL
