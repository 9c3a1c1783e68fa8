-- uses: purchases
-- The naive picks that product_recommendations has to beat: new products with the most buyers.
WITH known AS (FROM purchases WHERE NOT is_held_out),
popular AS (
    SELECT clean_product_id, row_number() OVER (ORDER BY count(*) DESC, clean_product_id) AS place
    FROM known GROUP BY clean_product_id
),
places AS (
    SELECT clean_customer_id, unnest(generate_series(1, count(*) + 10)) AS place
    FROM known GROUP BY clean_customer_id
)
SELECT clean_customer_id,
       row_number() OVER (PARTITION BY clean_customer_id ORDER BY place) AS pick_rank,
       clean_product_id
FROM places
JOIN popular USING (place)
ANTI JOIN known USING (clean_customer_id, clean_product_id)
QUALIFY pick_rank <= 10
