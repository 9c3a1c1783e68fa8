-- uses: aged_sales
-- Each store's actual revenue, and the naive forecast that store_sales_forecast has to beat.
SELECT clean_store_id, cutoff + days_on::INT AS sales_date,
       coalesce(sum(total_amount) FILTER (age = -days_on), 0) AS actual_revenue,
       coalesce(sum(total_amount) FILTER (age = 7 - days_on % 7), 0) AS forecast_revenue
FROM (SELECT *, unnest(range(28)) AS days_on FROM aged_sales)
WHERE is_plausible AND clean_store_id IS NOT NULL AND total_amount IS NOT NULL
GROUP BY clean_store_id, sales_date
HAVING max(age) > 0
