-- uses: plausible_sales
-- Recency, frequency and spend per customer, with their scores.
WITH behaviour AS (
    SELECT clean_customer_id,
           ((SELECT max(load_date) FROM bronze_sales_header) - max(sales_date))::INT
               AS recency_days,
           count(*) AS frequency, coalesce(sum(total_amount), 0) AS monetary
    FROM plausible_sales
    WHERE clean_customer_id IS NOT NULL
    GROUP BY clean_customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM behaviour
