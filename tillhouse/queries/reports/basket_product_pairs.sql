-- uses: basket_items
-- The pairs of products in at least five baskets.
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM basket_items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM items)
           / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets
HAVING count(*) >= 5
