-- uses: basket_items
-- The sets of products in at least ten baskets and at least one in 2,000.
WITH RECURSIVE total AS (
    SELECT count(DISTINCT transaction_id) FROM basket_items
), occurrences AS (
    SELECT transaction_id, [product] AS members FROM basket_items
    UNION ALL
    SELECT transaction_id, list_append(members, product)
    FROM occurrences JOIN basket_items USING (transaction_id)
    WHERE product > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product) >= greatest(10, (FROM total) / 2000)
)
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size,
       count(*) AS baskets, count(*) / (FROM total) AS support
FROM occurrences
WHERE len(members) > 1
GROUP BY members
