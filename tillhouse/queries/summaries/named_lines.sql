-- uses: silver_sales_line silver_product
-- All pairs of a line and a record of its product, with the day on which both are there.
SELECT product_name, quantity, quantity * line.price AS amount,
       greatest(line.load_date, product.load_date) AS paired_on
FROM silver_product product JOIN silver_sales_line line USING (product_id)
