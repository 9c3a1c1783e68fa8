-- uses: silver_customer
-- The one silver row that counts per clean customer id and batch, numbered in order.
SELECT *, [coalesce(value, '') FOR value IN [city, email, loyalty_tier]] AS tracked,
       row_number() OVER (PARTITION BY clean_customer_id ORDER BY load_date) AS step
FROM (SELECT DISTINCT ON (clean_customer_id, load_date) *
      FROM silver_customer ORDER BY customer_id DESC)
