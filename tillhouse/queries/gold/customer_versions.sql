-- uses: customer_deliveries
-- The customer dimension without its surrogate keys.
SELECT * EXCLUDE (created_at, source_file, load_date, tracked, step), load_date AS start_date,
       lead(load_date) OVER (PARTITION BY clean_customer_id ORDER BY step) AS end_date,
       if(end_date IS NULL, 'Y', 'N') AS is_current
FROM (FROM customer_deliveries
      QUALIFY tracked IS DISTINCT FROM
              lag(tracked) OVER (PARTITION BY clean_customer_id ORDER BY step))
