-- uses: customer_deliveries
-- The close-only customer dimension without its surrogate keys, by walking through the batches.
WITH RECURSIVE walk AS (
    SELECT clean_customer_id, step, tracked AS standing, 'open' AS action
    FROM customer_deliveries WHERE step = 1
    UNION ALL
    SELECT d.clean_customer_id, d.step, if(w.standing <> d.tracked, NULL, d.tracked),
           CASE WHEN w.standing IS NULL THEN 'open' WHEN w.standing <> d.tracked THEN 'close' END
    FROM walk w
    JOIN customer_deliveries d ON d.clean_customer_id = w.clean_customer_id AND d.step = w.step + 1
)
SELECT d.* EXCLUDE (created_at, source_file, load_date, tracked, step), load_date AS start_date,
       lead(load_date) OVER (PARTITION BY clean_customer_id ORDER BY step) AS end_date,
       if(end_date IS NULL, 'Y', 'N') AS is_current
FROM customer_deliveries d JOIN walk USING (clean_customer_id, step)
WHERE action IS NOT NULL
QUALIFY action = 'open'
