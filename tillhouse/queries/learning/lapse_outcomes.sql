-- uses: aged_sales
-- What customer_lapse_scores gives besides its scores.
SELECT clean_customer_id, min(age) FILTER (age > 0) AS idle_days,
       NOT bool_or(age BETWEEN -27 AND 0) AS lapsed
FROM aged_sales
WHERE is_plausible AND clean_customer_id IS NOT NULL
GROUP BY clean_customer_id
HAVING max(age) > 0
