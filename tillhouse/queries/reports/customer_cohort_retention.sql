-- uses: plausible_sales
-- Active customers and revenue per cohort and month.
WITH sales AS (
    SELECT *, date_trunc('month', min(sales_date) OVER (PARTITION BY clean_customer_id))::DATE
                  AS cohort_month
    FROM plausible_sales
    WHERE clean_customer_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, sales_date)::INT AS months_since,
       count(DISTINCT clean_customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, sum(total_amount) AS revenue
FROM sales
NATURAL JOIN (SELECT cohort_month, count(DISTINCT clean_customer_id) AS cohort_size
              FROM sales GROUP BY ALL)
GROUP BY cohort_month, months_since, cohort_size
