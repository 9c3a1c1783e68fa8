-- uses: sales_by_store latest_sales_header
-- Reported against deduplicated sales per store.
SELECT store_id, store_rows, coalesce(reported, 0) AS reported_sales,
       coalesce(once, 0) AS deduplicated_sales, reported_sales - deduplicated_sales AS overstatement
FROM (SELECT store_id, sum(total_sales) AS reported FROM sales_by_store GROUP BY ALL)
NATURAL JOIN (SELECT store_id, count(*) AS store_rows FROM silver_store GROUP BY ALL)
NATURAL LEFT JOIN (SELECT store_id, sum(total_amount) AS once FROM latest_sales_header GROUP BY ALL)
