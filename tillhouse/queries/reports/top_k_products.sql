-- uses: top_products
-- The ten product names with the highest revenue.
SELECT row_number() OVER (ORDER BY revenue DESC, product_name NULLS LAST)::INT AS sales_rank, *
FROM top_products
WHERE revenue IS NOT NULL
QUALIFY sales_rank <= 10
